"""Merges, conflicts, key discovery and features on small tables built here."""

import pytest

from tablewise.operators import dictionary, features, merge


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c")], "k long, l string")
    right = spark.createDataFrame([(None, "x"), (None, "y"), (None, "z"), (1, "w")], "k long, r string")
    m = merge.outer_merge([("left", left), ("right", right)], "k")
    assert m.df.count() == 6
    step = m.steps[0]
    assert step.rows_after == 6 and step.distinct_keys == 2 and step.duplicate_key_conflicts == 4


def test_repeated_keys_multiply_and_every_key_is_kept(spark):
    a = spark.createDataFrame([(1, 10.0), (1, 11.0), (2, 20.0)], "k long, v double")
    b = spark.createDataFrame([(1, 10.0), (1, 12.0), (3, 30.0)], "k long, v double")
    m = merge.outer_merge([("a", a), ("b", b)], "k", details=True)
    rows = m.df.collect()
    assert len(rows) == 6 and {r["k"] for r in rows} == {1, 2, 3}
    assert m.df.columns == ["k", "v", "v_source_1"]
    assert m.steps[0].conflicts == {"v": 3}
    details = m.conflict_frames[0].collect()
    assert sorted((d["existing_value"], d["new_value"]) for d in details) == [
        ("10.0", "12.0"), ("11.0", "10.0"), ("11.0", "12.0")]


def test_a_frequent_key_is_cut_up_without_changing_rows(spark):
    a = spark.createDataFrame([(i % 3, 7 if i % 3 == 0 else i, i % 2) for i in range(90)] + [(None, 1, 1)], "k long, v long, a long")
    b = spark.createDataFrame([(0, i % 5, i % 2) for i in range(40)] + [(5, 1, 1), (1, 2, 2)], "k long, v long, b long")
    c = spark.createDataFrame([(0, 3), (0, 3), (9, 4), (None, 1)], "k int, c long")
    sources = [("a", a), ("b", b), ("c", c)]
    whole = merge.outer_merge(sources, "k")
    cut = merge.outer_merge(sources, "k", rows_per_task=50, details=True, repeats=True)
    assert "_part" in merge.outer_merge(sources, "k", rows_per_task=50, compare=False).df._jdf.queryExecution().toString()
    rows = sorted(map(str, whole.df.collect()))
    assert rows == sorted(map(str, cut.df.collect())) and len(rows) == 30 * 40 * 2 + 30 + 30 + 1 + 1 + 2
    assert cut.duplicate_rows == len(rows) - len(set(rows))
    assert [(s.rows_before, s.rows_after, s.distinct_keys) for s in cut.steps] == [(91, 1262, 5), (1262, len(rows), 6)]
    differ = sum(x.v != y.v for x in a.collect() for y in b.collect() if x.k == y.k)
    assert whole.steps[0].conflicts == cut.steps[0].conflicts == {"v": differ}
    assert cut.conflict_frames[0].count() == differ


def test_only_renamed_columns_are_resolved(spark):
    a = spark.createDataFrame([(1, None, "kept", None)], "k long, x string, x_source_1 string, y string")
    b = spark.createDataFrame([(1, "y")], "k long, y string")
    resolved = merge.resolve_conflicts(merge.outer_merge([("a", a), ("b", b)], "k", compare=False))
    assert resolved.first().asDict() == {"k": 1, "x": None, "x_source_1": "kept", "y": "y"}


def test_plain_suffixes_and_resolution(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, "p", "y")], "k long, s string, t string")
    b = spark.createDataFrame([(1, "q", "z"), (2, "r", None)], "k long, s string, t string")
    basic = merge.outer_merge([("a", a), ("b", b)], "k", suffix=merge.suffix_plain, compare=False).df
    assert basic.columns == ["k", "s", "t", "s_2", "t_2"]
    resolved = merge.resolve_conflicts(merge.outer_merge([("a", a), ("b", b)], "k", compare=False))
    assert sorted(map(tuple, resolved.collect())) == [(1, "q", "x"), (2, "p", "y")]


def test_missing_key_is_an_error(spark):
    a = spark.createDataFrame([(1,)], "k long")
    b = spark.createDataFrame([(1,)], "other long")
    with pytest.raises(ValueError):
        merge.outer_merge([("a", a), ("b", b)], "k")
    with pytest.raises(ValueError):
        merge.choose_merge_key([("a", spark.createDataFrame([(1,)], "x long")),
                                ("b", spark.createDataFrame([(1,)], "y long"))])


def test_auto_key_prefers_id_names(spark):
    a = spark.createDataFrame([(1, 2, "c")], "SK_ID_CURR long, AMT_CREDIT long, NAME string")
    b = spark.createDataFrame([(1, 2)], "SK_ID_CURR long, AMT_CREDIT long")
    assert merge.choose_merge_key([("a", a), ("b", b)]) == ("SK_ID_CURR", 14)


def test_ratios_are_null_on_zero_divisors(spark):
    df = spark.createDataFrame([(100.0, 0.0, 2.0, 10.0, 5, 0)],
                               "amt_income_total double, amt_credit double, cnt_fam_members double, "
                               "amt_annuity double, days_employed long, days_birth long")
    out, added = features.ratio_features(df)
    r = out.collect()[0]
    assert added == ["income_credit_perc", "income_per_person", "annuity_income_perc", "payment_rate",
                     "days_employed_perc"]
    assert r["income_credit_perc"] is None and r["income_per_person"] == 50.0 and r["days_employed_perc"] is None


def test_sentinel_removed_only_in_day_columns(spark):
    df = spark.createDataFrame([(365243, 365243.0, 365243)], "days_employed long, days_first_due double, other long")
    r = features.sentinel_to_null(df).collect()[0]
    assert (r["days_employed"], r["days_first_due"], r["other"]) == (None, None, 365243)


def test_key_aggregates_single_and_null_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (2, None), (None, 7.0)], "k long, v double")
    out = {r["k"]: r for r in features.key_aggregates(df, "k").collect()}
    assert set(out) == {1, 2}
    assert (out[1]["v_std"], out[1]["v_mean"]) == (0.0, 5.0)
    assert (out[2]["v_mean"], out[2]["v_std"], out[2]["v_min"], out[2]["v_max"]) == (0.0, 0.0, 0.0, 0.0)
    attached = features.attach_key_aggregates(df, "k").collect()
    assert len(attached) == 4 and [r["v_mean"] for r in attached if r["k"] is None] == [None]


def test_one_hot_ones_sum_to_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "s string, n long")
    encoded, indicators = dictionary.one_hot_encode(df)
    rows = indicators.collect()
    assert [r["indicator_column"] for r in rows] == ["s_a", "s_b", "s_nan"]
    assert sum(r["ones"] for r in rows) == 4
    assert encoded.columns == ["s_a", "s_b", "s_nan", "n"]


def test_golden_record_report(spark):
    apps = spark.createDataFrame([(1, 100.0, 50.0), (2, 200.0, 0.0)], "sk_id_curr long, amt_income_total double, amt_credit double")
    prior = spark.createDataFrame([(1, 10, 60.0), (1, 11, 70.0), (3, 12, 80.0)], "sk_id_curr long, sk_id_prev long, amt_credit double")
    g = merge.golden_record([("apps", apps), ("prior", prior)], "sk_id_curr")
    rep = merge.merge_report(g)
    assert rep["total_rows"] == 4 and rep["joins"] == 1 and rep["sources"] == 2
    assert rep["value_conflicts"] == 2 and rep["duplicate_key_conflicts"] == 1
    assert rep["feature_names"][0] == "income_credit_perc"
