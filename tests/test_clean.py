"""Cleaning steps on small tables built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from tablewise.operators import clean
from tablewise.operators.profile import TableProfile


def _table_with_gaps(spark, n_null):
    rows = [(i, None if i < n_null else float(i)) for i in range(100)]
    return spark.createDataFrame(rows, "id long, x double")


@pytest.mark.parametrize("nulls,action", [(10, "fill_mean"), (11, "fill_median"), (50, "fill_median"),
                                          (51, "drop_sparse")])
def test_tiered_imputation_boundaries(spark, nulls, action):
    step = clean.impute_tiered(_table_with_gaps(spark, nulls))
    assert [e["action"] for e in step.log] == [action]
    if action == "drop_sparse":
        assert step.df.columns == ["id"]
    else:
        assert step.df.where(F.col("x").isNull()).count() == 0


def test_imputation_keeps_present_values_and_widens_integers(spark):
    rows = [(i, None if i % 20 == 0 else i * 2) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, n long")
    out = clean.impute_tiered(df).df
    assert dict(out.dtypes)["n"] == "double"
    joined = out.alias("o").join(df.alias("i"), "id").where("i.n IS NOT NULL")
    assert joined.where("o.n != CAST(i.n AS DOUBLE)").count() == 0


def test_mode_fill_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "s string")
    out = clean.impute_mode(df).df
    assert sorted(r["s"] for r in out.collect()) == ["a", "a", "a", "b", "b"]


def test_capped_values_lie_within_fences(spark):
    rows = [(float(v),) for v in list(range(60)) + [500, 900, -400]] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    step = clean.cap_outliers(df)
    d = step.details[0]
    lo, hi = step.df.agg(F.min("x"), F.max("x")).collect()[0]
    assert d["lower"] <= lo and hi <= d["upper"] and d["changed"] == 3
    assert step.df.where(F.col("x").isNull()).count() == 1


def test_dedupe_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (2, "b")], "k long, s string")
    once = clean.drop_duplicate_rows(df).df
    twice = clean.drop_duplicate_rows(once).df
    assert once.count() == 3 and sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_robust_scale_spares_ids_and_divides_by_one_for_flat_columns(spark):
    # 80 equal values and 20 spread ones: numeric, interquartile range 0, outliers present.
    rows = [(i, 5.0 if i < 80 else 50.0 + i, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "sk_id_curr long, flat double, amount double")
    step = clean.robust_scale(df)
    scaled = {d["column_name"]: d for d in step.details}
    assert "sk_id_curr" not in scaled
    assert scaled["flat"]["divisor"] == 1.0 and scaled["flat"]["median"] == 5.0


@pytest.mark.parametrize("lo,hi,target,ref", [(0, 254, "SMALLINT", "uint8"), (0, 255, "SMALLINT", "uint16"),
                                              (-127, 0, "TINYINT", "int8"), (-128, 0, "TINYINT", "int16"),
                                              (0, 100, "TINYINT", "uint8")])
def test_integer_narrowing(spark, lo, hi, target, ref):
    df = spark.createDataFrame([(lo,), (hi,), (None,)], "x long")
    step = clean.narrow_integers(df)
    d = step.details[0]
    assert (d["target_type"], d["reference_type"]) == (target, ref)
    assert sorted(r["x"] for r in step.df.collect() if r["x"] is not None) == [lo, hi]


def test_float_narrowing(spark):
    df = spark.createDataFrame([(0.5, 123456789.123), (0.25, 1.0)], "a double, b double")
    step = clean.narrow_floats(df)
    got = {d["column_name"]: d["narrowed"] for d in step.details}
    assert got == {"a": True, "b": False}
    assert dict(step.df.dtypes) == {"a": "float", "b": "double"}


def test_categorical_marking_keeps_values(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), ("x",), ("x",)], "s string")
    step = clean.encode_categories(df)
    assert step.df.schema["s"].metadata == {"categorical": True}
    assert [r["s"] for r in step.df.collect()] == ["x", "y", "x", "x", "x"]


def test_pipeline_log_order_and_rescoring(spark):
    rows = [(i, "EUR", None if i % 3 else float(i), float(i % 17) if i % 40 else 999.0) for i in range(300)]
    rows += rows[:6]
    df = spark.createDataFrame(rows, "k long, currency string, sparse double, amt double")
    result = clean.clean_table(df)
    actions = [e["action"] for e in result.log]
    assert actions[0] == "drop_constant" and "drop_sparse" in actions and "drop_duplicates" in actions
    assert actions.index("drop_duplicates") > actions.index("drop_sparse")
    assert result.df.count() == 300
    assert "currency" not in result.df.columns and "sparse" not in result.df.columns


def test_clean_basic_dedupes_then_fills_medians(spark):
    rows = [(1, 10.0), (1, 10.0), (2, None), (3, 30.0), (4, 40.0)]
    out = clean.clean_basic(spark.createDataFrame(rows, "k long, v double"))
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(1, 10.0), (2, 30.0), (3, 30.0), (4, 40.0)]


def test_profile_of_cleaned_table_has_no_gaps(spark):
    rows = [(i, None if i % 9 == 0 else float(i), "a" if i % 5 else None) for i in range(200)]
    result = clean.clean_table(spark.createDataFrame(rows, "k long, v double, s string"))
    assert TableProfile(result.df).missing_cells == 0
