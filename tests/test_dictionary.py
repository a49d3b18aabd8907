"""Numbering of distinct values on small tables built here."""

import random

from tablewise.operators.dictionary import number_rows, one_hot_codes


def test_numbers_have_no_gaps(spark):
    draw = random.Random(1)
    rows = [(draw.choice([0, 0, 0, 1, 7]), f"v{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "part int, value string").repartition(7)
    values = [v for _, v in sorted(rows, key=lambda r: r[1])]
    assert [r.value for r in sorted(number_rows(df, ["value"]).collect(), key=lambda r: r.code)] == values
    for part in (0, 1, 7):
        got = sorted((r.code, r.value) for r in number_rows(df, ["value"], within="part").collect() if r.part == part)
        assert got == list(enumerate(sorted(v for p, v in rows if p == part)))
    assert number_rows(df.limit(0), ["value"]).collect() == []


def test_codes_lead_back_to_the_strings(spark):
    rows = [("a", 1, "x"), (None, 2, "nan"), ("A ", 3, None), ("a", 4, "x"), ("nan", 5, "")]
    df = spark.createDataFrame(rows, "s string, s_a long, t string")
    coded, indicators = one_hot_codes(df)
    names = {r.code: r for r in indicators.collect()}
    assert [names[i].indicator_column for i in range(len(names))] == ["s_A ", "s_a_", "s_nan", "s_nan_", "t_", "t_nan", "t_x", "t_nan_"]
    back = [tuple(names[i].value for i in r.indicators) for r in sorted(coded.collect(), key=lambda r: r.s_a)]
    assert coded.columns == ["s_a", "indicators"] and back == [(s, t) for s, _, t in rows]
    assert all(r.ones == sum(r.code in x.indicators for x in coded.collect()) for r in names.values())


def test_many_values_stay_off_the_driver(spark):
    df = spark.range(200_000).selectExpr("concat('v', id % 150000) AS s", "id")
    coded, indicators = one_hot_codes(df)
    assert indicators.count() == 150_001
    assert coded.selectExpr("explode(indicators) AS code").distinct().count() == 150_000
