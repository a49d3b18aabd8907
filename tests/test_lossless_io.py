"""Values that reading and writing must not change, and caps that must not exist."""

import datetime

from tablewise.operators.dictionary import one_hot_encode
from tablewise.operators.profile import TableProfile
from tablewise.operators.columns import missing_by_column, table_overview
from tablewise.sources import files


def test_written_csv_reads_back_equal(spark, scratch_dir):
    at = datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = spark.createDataFrame(
        [(" both ", at, 1.5), ("", at, None), (None, None, 0.1), ('a "b", c\nd', at, -0.0), ("\ttab", at, 1e300)],
        "t string, at timestamp_ntz, x double")
    files.write_csv(df, f"{scratch_dir}/csv")
    back = files.read_csv_back(spark, f"{scratch_dir}/csv", df.schema)
    assert back.exceptAll(df).count() == df.exceptAll(back).count() == 0 and back.count() == 5


def test_one_hot_takes_any_vocabulary_and_separates_nan_from_null(spark):
    df = spark.createDataFrame([("nan",), (None,), ("b",)], "c string")
    encoded, info = one_hot_encode(df)
    assert encoded.columns == ["c_b", "c_nan", "c_nan_"] and {r.ones for r in info.collect()} == {1}


def test_simple_figures_need_no_frequency_table(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    profile = TableProfile(df)
    assert table_overview(df, profile).first().row_count == 2
    assert [r.missing_count for r in missing_by_column(df, profile).collect()] == [0, 1]
    assert "freq" not in profile.__dict__
