"""Monthly scores, spellings and validation on small tables with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewise.operators.profile import TableProfile
from tablewise.operators.score import score_table
from tablewise.operators.spellings import spelling_variants, with_standard_spellings
from tablewise.operators.trend import monthly_quality
from tablewise.operators.validate import set_apart, with_failed_rules


def test_a_month_scores_like_a_table_of_its_own(spark):
    rows = [(i, float(i % 7) if i % 5 else None, -9000 if i % 50 else 5, i % 4 if i < 60 else 1, "a" if i % 3 else None,
             dt.datetime(2024, 1 + i // 60, 3)) for i in range(150)] + [(0, None, -9000, 0, None, dt.datetime(2024, 1, 3))] * 3
    rows += [(900, 1e6, -9000, 1, "b", dt.datetime(2024, 2, 3)), (1, 1.0, 1, 1, "no month", None)]
    df = spark.createDataFrame(rows, "id long, amount double, days_birth long, target long, note string, at timestamp_ntz")
    months = {r.month: r for r in monthly_quality(df, "at").collect()}
    assert sorted(months) == [dt.date(2024, m, 1) for m in (1, 2, 3)]
    for month, row in months.items():
        profile = TableProfile(df.where(F.trunc(F.to_date("at"), "month") == F.lit(month)))
        alone = score_table(profile)
        assert row.quality_score == pytest.approx(alone["raw_score"]) and row.grade == alone["grade"]
        assert (row.row_count, row.duplicate_rows, row.anomalies) == (profile.row_count, profile.duplicate_rows, profile.anomalies)
        assert row.missing_pct == pytest.approx(100 * profile.missing_cells / (6 * profile.row_count))
    assert monthly_quality(df.limit(0), "at").count() == 0


def test_variants_take_the_most_common_spelling(spark):
    texts = ["Cash"] * 3 + ["cash ", " CASH"] + ["Two  Words", "two words"] + ["Été", "été", "été", "ete", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, `odd name` string")
    variants = spelling_variants(df)
    assert {tuple(r)[1:] for r in variants.collect()} == {
        ("cash ", "Cash", 1), (" CASH", "Cash", 1), ("two words", "Two  Words", 1), ("Été", "été", 1)}
    unified = with_standard_spellings(df, variants)
    assert unified.columns == df.columns
    assert [r[1] for r in unified.orderBy("id").collect()] == ["Cash"] * 5 + ["Two  Words"] * 2 + ["été"] * 3 + ["ete", "", None]
    assert spelling_variants(unified).count() == 0


def test_every_row_is_passed_or_set_apart_unchanged(spark, scratch_dir):
    rows = [(1, 5.0), (1, 5.0), (2, -1.0), (3, -1.0), (None, None), (3, 2.0), (3, 2.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    known = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    failed = set_apart(with_failed_rules(df, {"negative": F.col("v") < 0}, {"absent": ("k", known)}), f"{scratch_dir}/out")
    assert sorted(map(tuple, failed.collect())) == [
        (2, -1.0, ["negative"]), (3, -1.0, ["absent", "negative"]), (3, 2.0, ["absent"]), (3, 2.0, ["absent"])]
    passed = spark.read.parquet(f"{scratch_dir}/out/passed")
    assert passed.columns == df.columns and sorted(map(tuple, passed.collect()), key=str) == [(1, 5.0), (1, 5.0), (None, None)]


def test_months_shuffle_no_whole_rows(spark):
    df = spark.createDataFrame([("2024-01-05", "long text"), ("2024-01-05", "long text")], "at string, note string")
    result = monthly_quality(df.withColumn("at", F.col("at").cast("timestamp")), "at")
    assert [r.duplicate_rows for r in result.collect()] == [1]
    dealt = [line for line in result._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert dealt and not any("note#" in line for line in dealt)
