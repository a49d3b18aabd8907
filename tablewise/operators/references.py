"""Find which columns refer to the key of another table, by their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored
from tablewise.operators.profile import cells_of, column_specs, duplicate_row_count, frequency_table
from tablewise.operators.score import run_together


def _values(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The distinct values of a table's whole-number and text columns with
    their numbers of rows, and one row of figures for each of these columns."""
    specs = [s for s in column_specs(df) if s.kind in ("integer", "string")]
    if not specs:
        return None
    names = df.sparkSession.createDataFrame([(s.position, s.name, s.kind) for s in specs], "pos int, column_name string, kind string")
    freq = frequency_table(cells_of(df, name, specs)).join(F.broadcast(names), "pos")
    values = stored(freq.select(F.col("ds").alias("table_name"), "column_name", "kind", "k", "cnt"))
    rows = duplicate_row_count(df).first()
    # A column without nulls that has as many values as there are different rows tells these apart.
    different = rows["rows"] - rows["duplicate_rows"]
    columns = values.groupBy("table_name", "column_name").agg(
        F.count("k").alias("distinct_count"), F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("cnt"))), F.lit(0)).alias("present"),
        F.count_if(F.col("k").isNull()).alias("nulls")).withColumn(
        "is_key", (F.col("nulls") == 0) & (F.col("distinct_count") == different)).drop("nulls")
    return values.where("k IS NOT NULL"), columns


def find_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for every column and key of another table that share a value.

    A key is a whole-number or text column without nulls whose values tell all
    different rows of its table apart.  Every column's values are counted before
    they meet, so a frequent value costs one row for each column that holds it.
    """
    found = [f for f in run_together(*[lambda name=name, df=df: _values(name, df) for name, df in tables.items()]) if f]
    values, columns = (reduce(DataFrame.unionByName, part) for part in zip(*found))
    columns = stored(columns)
    keys = columns.where("is_key").select(
        F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), F.col("distinct_count").alias("key_count"))
    key_values = values.select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "kind", "k").join(
        F.broadcast(keys), ["key_table", "key_column"])
    pair = ["table_name", "column_name", "key_table", "key_column"]
    shared = values.join(key_values, ["kind", "k"]).where("table_name != key_table").groupBy(*pair, "key_count").agg(
        F.count("*").alias("matched_count"), F.sum("cnt").alias("matched_rows"), F.max("cnt").alias("max_rows"))
    return shared.join(F.broadcast(columns), ["table_name", "column_name"]).select(
        *pair, "distinct_count", "matched_count", "key_count", (F.col("present") - F.col("matched_rows")).alias("dangling_rows"), "max_rows")
