"""Profile, score and report rules on small tables built here, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators import columns as cols
from tablewise.operators import profile as prof
from tablewise.operators.profile import TableProfile
from tablewise.operators.score import Policy, score_table


def numpy_quartiles(values):
    return [float(np.percentile(values, q * 100)) for q in (0.25, 0.5, 0.75)]


def test_quartiles_match_linear_interpolation(spark):
    values = [5.0, 1.0, 1.0, 2.0, 9.0, 7.0, 7.0, 7.0, -3.0, 0.5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    c = TableProfile(df).column("x")
    assert [c["q1"], c["median"], c["q3"]] == pytest.approx(numpy_quartiles(values))
    assert c["missing_count"] == 2 and c["distinct_count"] == 7


def test_bucketed_quantiles_equal_direct_ones(spark, monkeypatch):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(0, 10, 3000).round(1), np.full(1500, 4.2)])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "x double, g long")
    freq = prof.frequency_table(prof.cells_of(df, "t"))
    moments = prof.column_statistics(freq).where("pos = 1")
    monkeypatch.setattr(prof, "BUCKET_VALUES", 50)
    bucketed = prof.exact_quantiles(freq, moments, prof.QUARTILES, max_distinct=2000).where("pos = 1").collect()[0]
    assert [bucketed["q_0"], bucketed["q_1"], bucketed["q_2"]] == pytest.approx(numpy_quartiles(values))


def test_profile_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, float(i % 11) if i % 5 else None, f"s{i % 4}") for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b double, c string")
    one = TableProfile(df.coalesce(1)).columns
    many = TableProfile(df.repartition(9)).columns
    for x, y in zip(one, many):
        for k in x:
            if isinstance(x[k], float):
                assert x[k] == pytest.approx(y[k])
            else:
                assert x[k] == y[k]


def test_value_on_a_fence_is_not_an_outlier(spark):
    # q1 = 1, q3 = 3, iqr = 2, fences -2 and 6: 6 is on the fence, 6.5 is outside.
    values = [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert TableProfile(df).column("x")["iqr_outliers"] == 0
    df2 = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 6.5]], "x double")
    c = TableProfile(df2).column("x")
    assert c["upper"] < 6.5 and c["iqr_outliers"] == 1


def test_outliers_counted_when_iqr_is_zero_but_not_scored(spark):
    df = spark.createDataFrame([(0,)] * 20 + [(1,)], "flag long")
    p = TableProfile(df)
    assert p.column("flag")["iqr_outliers"] == 1
    assert score_table(p)["outlier_penalty"] == 0.0


def test_semantic_type_boundaries(spark):
    forty_nine = spark.createDataFrame([(i % 49,) for i in range(2000)], "x long")
    fifty = spark.createDataFrame([(i % 50,) for i in range(2000)], "x long")
    assert TableProfile(forty_nine).column("x")["semantic_type"] == "categorical_candidate"
    assert TableProfile(fifty).column("x")["semantic_type"] == "numeric"


def test_id_like_boundary(spark):
    ninety_five = spark.createDataFrame([(f"v{i % 95}",) for i in range(100)], "s string")
    ninety_six = spark.createDataFrame([(f"v{i % 96}",) for i in range(100)], "s string")
    assert not cols.is_id_like(TableProfile(ninety_five).column("s"))
    assert cols.is_id_like(TableProfile(ninety_six).column("s"))


def test_strings_compare_exactly_and_booleans_are_not_numeric(spark):
    df = spark.createDataFrame([("Y", True), ("y", False), (" Y", True), (None, None)], "f string, b boolean")
    p = TableProfile(df)
    assert p.column("f")["distinct_count"] == 3
    assert p.column("b")["semantic_type"] == "boolean"
    assert p.type_counts()["numeric_columns"] == 0


@pytest.mark.parametrize("birth,penalty", [(0, 0.0), (1, 1.0), (-43800, 0.0), (-43801, 1.0)])
def test_birth_rules(spark, birth, penalty):
    df = spark.createDataFrame([(birth,), (-10000,)], "days_birth long")
    s = score_table(TableProfile(df))
    assert s["context_penalty"] == penalty


def test_grade_uses_unrounded_score():
    p = Policy()
    assert p.grade(84.96) == "B" and round(84.96, 1) == 85.0
    assert Policy(grade_a=95, grade_b=90, grade_c=80, grade_d=70).grade(69.99) == "F"


def test_score_stays_in_range_under_a_harsh_policy(spark):
    df = spark.createDataFrame([(None, 1, "x")] * 10 + [(1.0, 1, "x")], "a double, b long, c string")
    harsh = Policy(duplicate_scale=10, duplicate_cap=100, constant_per_column=50, constant_cap=100,
                   missing_scale=10, missing_cap=100)
    s = score_table(TableProfile(df), harsh)
    assert s["quality_score"] == 0.0 and s["grade"] == "F"


def test_duplicates_treat_nulls_and_nan_as_equal(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (2, "a", 1.0)]
    df = spark.createDataFrame(rows, "k long, s string, x double")
    assert TableProfile(df).duplicate_rows == 1


def test_correlation_matches_numpy_on_pairwise_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300)
    rows = [(float(a), None if i % 10 == 0 else float(b), 1.0) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    out = {(r["col_a"], r["col_b"]): r for r in cols.correlation_frame(df).collect()}
    keep = [i for i in range(300) if i % 10]
    assert out[("x", "y")]["r"] == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1], rel=1e-10)
    assert out[("x", "y")]["n"] == len(keep)
    assert ("x", "c") not in out


def test_approximate_profile_is_close(spark):
    rows = [(i, float(i % 1000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "a long, b double")
    out = {r["column_name"]: r for r in cols.approx_column_profile(df).collect()}
    assert abs(out["a"]["approx_distinct"] - 20000) <= 0.05 * 20000
    assert abs(out["b"]["approx_median"] - 499.5) <= 0.01 * 1000 + 1
    assert out["a"]["non_null"] == 20000 and not math.isnan(out["a"]["approx_q1"])


def test_per_dataset_scores_round_like_python(spark):
    from tablewise.operators.score import round_one_place

    got = [r[0] for r in spark.createDataFrame([(92.35,), (92.25,), (84.96,)], "x double")
           .select(round_one_place("x")).collect()]
    assert got == [round(92.35, 1), round(92.25, 1), round(84.96, 1)] == [92.3, 92.2, 85.0]


def test_profile_mixes_quartile_methods_per_column(spark, monkeypatch):
    rng = np.random.default_rng(11)
    wide = rng.normal(0, 100, 2000).round(2)
    narrow = rng.integers(0, 5, 2000)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(wide, narrow)], "wide double, narrow long")
    monkeypatch.setattr(prof, "BUCKET_VALUES", 100)
    p = TableProfile(df)
    for name, values in (("wide", wide), ("narrow", narrow)):
        c = p.column(name)
        assert [c["q1"], c["median"], c["q3"]] == pytest.approx(numpy_quartiles(values))
        assert c["std"] == pytest.approx(float(np.std(values, ddof=1)))


def test_profile_sample_is_exact_reproducible_and_drawn_from_the_input(spark):
    from collections import Counter

    from tablewise.operators.sample import profile_sample

    rows = [(i % 97, f"r{i % 13}") for i in range(3000)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "a long, b string")
    first = profile_sample(df, size=400, seed=42, threshold=1000).collect()
    again = profile_sample(df, size=400, seed=42, threshold=1000).collect()
    assert len(first) == 400 and {r["sample_size"] for r in first} == {400}
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    have = Counter(rows)
    took = Counter((r["a"], r["b"]) for r in first)
    assert all(have[k] >= n for k, n in took.items())
    small = profile_sample(df, size=400, seed=42, threshold=5000).collect()
    assert len(small) == len(rows)


def test_low_variance_counts_only_columns_in_question(spark, monkeypatch):
    counted = []
    whole = prof.cells_of
    monkeypatch.setattr(prof, "cells_of", lambda df, *rest: counted.append(df.columns) or whole(df, *rest))
    df = spark.range(2000).selectExpr("id", "id % 19 AS few", "id % 20 AS enough", "0 AS one", "CAST(id AS string) AS name",
                                      "IF(id % 2 = 0, 'x', NULL) AS gaps", "array(id % 3) AS list")
    found = {r.column_name: r.distinct_count for r in cols.low_variance_columns(df).collect()}
    assert found == {"few": 19, "list": 3}
    assert counted == [["few", "enough", "one", "gaps", "list"]]
    assert cols.low_variance_columns(df.select("id")).count() == 0
