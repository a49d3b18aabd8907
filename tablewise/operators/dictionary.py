"""Number the distinct values of columns, however many there are."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.joins import BROADCAST_ROWS
from tablewise.functions.storage import stored
from tablewise.functions.types import kind

#: Indicator columns that a table may get at most.
WIDEST = 10_000


def number_rows(df: DataFrame, order: list[str], within: str | None = None) -> DataFrame:
    """``df`` with ``code``, which numbers its rows from 0 without gaps in
    ascending ``order``, anew for each value of ``within``.

    Rows are dealt out by ranges and sorted in their tasks; the number of rows
    in the ranges before, a few figures for each task, does the rest.
    """
    keys = [within, *order] if within else order
    placed = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_place", F.monotonically_increasing_id()))
    group = F.col(within) if within else F.lit(0)
    # The number of the task stands above the lowest 33 bits of the place.
    piece = F.shiftright("_place", 33)
    counts = placed.groupBy(group.alias("_group"), piece.alias("_piece")).agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    rows = []
    for _, pieces in groupby(sorted(counts.collect()), key=lambda r: r["_group"]):
        before = 0
        for r in pieces:
            rows.append((r["_group"], r["_piece"], r["first"] - before))
            before += r["n"]
    starts = df.sparkSession.createDataFrame(rows, f"_group {counts.schema['_group'].dataType.simpleString()}, _piece bigint, _start bigint")
    return placed.withColumns({"_group": group, "_piece": piece}).join(F.broadcast(starts), ["_group", "_piece"]).withColumn(
        "code", F.col("_place") - F.col("_start")).select(*df.columns, "code")


def one_hot_codes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace all string columns by the numbers of the indicators that are 1.

    Every string column has an indicator for each of its values, in ascending
    order, and one for nulls.  Returns the table with ``indicators``, one number
    for each string column in place of the columns themselves, and one row per
    indicator: ``code``, ``source_column``, ``indicator_column``
    (``{column}_{value}`` or ``{column}_nan``), ``value`` and ``ones``.  A name
    that is taken gets underscores added.
    """
    strings = {i: f.name for i, f in enumerate(df.schema.fields) if kind(f.dataType) == "string"}
    rest = [qcol(c) for c in df.columns if c not in strings.values()]
    spark = df.sparkSession
    if not strings:
        none = "code bigint, source_column string, indicator_column string, value string, ones bigint"
        return df.withColumn("indicators", F.array().cast("array<bigint>")), spark.createDataFrame([], none)
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("at"), qcol(c).alias("value"), F.lit(1).alias("one"))
                                         for i, c in strings.items()])))
    nulls = spark.createDataFrame([(i, None, 0) for i in strings], "at int, value string, one int")
    counts = cells.union(nulls).groupBy("at", "value").agg(F.sum("one").alias("ones")).withColumn("absent", F.col("value").isNull())
    numbered = stored(number_rows(counts, ["at", "absent", "value"]))
    column = F.element_at(F.create_map(*[F.lit(x) for item in strings.items() for x in item]), F.col("at"))
    names = _distinct(numbered.withColumn("source_column", column).withColumn(
        "indicator_column", F.concat("source_column", F.lit("_"), F.coalesce("value", F.lit("nan")))),
        "indicator_column", [c for c in df.columns if c not in strings.values()])

    small = numbered.count() <= BROADCAST_ROWS
    of_null = {r["at"]: r["code"] for r in numbered.where("absent").collect()}  # one for each column
    coded = df
    for i, c in strings.items():
        side = numbered.where(f"at = {i} AND NOT absent").select(F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_c{i}"))
        coded = coded.join(F.broadcast(side) if small else side, qcol(c) == F.col(f"_v{i}"), "left")
    ones = F.array(*[F.coalesce(f"_c{i}", F.lit(of_null[i]).cast("bigint")) for i in strings])
    return coded.select(*rest, ones.alias("indicators")), names.select(
        "code", "source_column", "indicator_column", "value", "ones")


def _distinct(rows: DataFrame, name: str, taken: list[str]) -> DataFrame:
    """``rows`` with underscores added to names that ``taken`` or a smaller
    code has already."""
    again = F.row_number().over(Window.partitionBy(name).orderBy("code")) - (~F.col(name).isin(taken)).cast("int")
    while True:
        rows = stored(rows.withColumn("_again", again))
        if rows.where("_again > 0").isEmpty():
            return rows.drop("_again")
        rows = rows.withColumn(name, F.concat(name, F.repeat(F.lit("_"), F.col("_again")))).drop("_again")


def one_hot_encode(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each string column by 0/1 columns, one for each indicator of
    :func:`one_hot_codes`; also returns those.  For up to ``WIDEST`` of them."""
    coded, indicators = one_hot_codes(df)
    names = indicators.orderBy("code").limit(WIDEST + 1).collect()
    if len(names) > WIDEST:
        raise ValueError(f"more than {WIDEST} indicator columns; use one_hot_codes")
    columns = []
    for c in df.columns:
        own = [r for r in names if r["source_column"] == c]
        columns += [F.array_contains("indicators", r["code"]).cast("tinyint").alias(r["indicator_column"]) for r in own] or [qcol(c)]
    return coded.select(*columns), indicators.drop("code")
