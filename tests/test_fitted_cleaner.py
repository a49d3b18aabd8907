"""The cleaner that is fitted on some rows and applied to others."""

import random
import statistics

import pytest

from tablewise.operators.fitted import changed_cells, clean_fitted, fit_cleaner

SCHEMA = "id long, same int, sparse double, amount double, size long, kind string, flag boolean"


def applicants(seed, n):
    draw = random.Random(seed)
    return [(i, 1, 1.0 * i if i % 3 == 0 else None, draw.choice([None, *[draw.gauss(100, 5)] * 6]), draw.randrange(200, 400) if i % 40 else 9999,
             draw.choice(["a", "a", "b", None]), draw.choice([True, True, False])) for i in range(n)]


def test_new_rows_are_cleaned_by_past_figures(spark, scratch_dir):
    past = applicants(1, 400)
    fit_cleaner(spark.createDataFrame([*past, past[0]], SCHEMA), ("id",)).write.parquet(f"{scratch_dir}/figures")
    figures = spark.read.parquet(f"{scratch_dir}/figures")
    of = {r.column_name: r for r in figures.collect()}
    assert {c for c, r in of.items() if r.dropped} == {"same", "sparse"} and "id" not in of
    amounts = [r[3] for r in [*past, past[0]] if r[3] is not None]
    assert of["amount"].fill_number == pytest.approx(statistics.median(amounts))  # more than a tenth is missing
    sizes = [r[4] for r in [*past, past[0]]]
    assert of["size"].fill_number == pytest.approx(statistics.mean(sizes)) and of["kind"].fill_text == "a" and of["flag"].fill_text == "true"
    low, _, high = statistics.quantiles(sizes, n=4, method="inclusive")
    upper = high + 1.5 * (high - low)
    assert of["size"].upper == pytest.approx(upper)
    once = [min(r[4], upper) for r in past]  # the repeated row counts once
    low, middle, high = statistics.quantiles(once, n=4, method="inclusive")
    assert (of["size"].median, of["size"].divisor) == pytest.approx((middle, high - low))

    new = [(1, 5, None, None, None, None, None), (2, 6, 3.0, 100.0, 100_000, "new", False), (2, 6, 3.0, 100.0, 100_000, "new", False)]
    df = spark.createDataFrame(new, SCHEMA)
    cleaned = clean_fitted(df, figures)
    assert cleaned.columns == ["id", "amount", "size", "kind", "flag"]
    rows = sorted(map(tuple, cleaned.collect()))
    assert len(rows) == 3 and rows[0][3:] == ("a", True) and rows[1][3:] == ("new", False)
    filled = min(of["size"].fill_number, upper)
    assert rows[0][2] == pytest.approx((filled - middle) / (high - low)) and rows[1][2] == pytest.approx((upper - middle) / (high - low))
    assert clean_fitted(df.limit(1), figures).first() == cleaned.first()
    changed = {r.column_name: (r.filled, r.capped) for r in changed_cells(df, figures).collect()}
    assert changed["size"][0] == 1 and changed["size"][1] >= 2 and changed["kind"] == (1, 0) and changed["same"] == (0, 0)


def test_without_past_rows_every_column_is_dropped(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert all(r.dropped for r in fit_cleaner(empty).collect())
