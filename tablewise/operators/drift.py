"""How far the values of a table have shifted since its first month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import stored
from tablewise.operators.profile import cells_of, column_specs, frequency_table

#: Share that an empty bin counts as.
LEAST_SHARE = 1e-4
#: Bins of about equal size that the first month's numbers are cut into.
NUMBER_BINS = 10


def bin_edges(values: DataFrame, bins: int = NUMBER_BINS) -> DataFrame:
    """``pos, edges``: for each column in ``values`` (``pos, v, cnt``, values
    distinct) the smallest values that 1/bins, 2/bins, ... of all rows do not
    exceed.

    Values are dealt out by ranges and counted up inside each range, so that no
    column has to fit into one task.
    """
    placed = stored(values.select("pos", "v", "cnt").repartitionByRange("pos", "v").withColumn("piece", F.spark_partition_id()))
    column = Window.partitionBy("pos")
    earlier = column.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("pos", "piece").agg(F.sum("cnt").alias("n")).select(
        "pos", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(column).alias("total"))
    reached = F.col("before") + F.sum("cnt").over(Window.partitionBy("pos", "piece").orderBy("v"))
    counted = placed.join(F.broadcast(pieces), ["pos", "piece"]).withColumn("reached", reached)
    edges = [F.min(F.when(bins * F.col("reached") >= k * F.col("total"), F.col("v"))) for k in range(1, bins)]
    return counted.groupBy("pos").agg(F.array_distinct(F.array(*edges)).alias("edges"))


def _shift(share: Column, before: Column) -> Column:
    return (share - before) * F.ln(share / before)


def monthly_drift(df: DataFrame, time: str, spared: tuple[str, ...] = ()) -> DataFrame:
    """``month, column_name, psi``: the population stability index of every
    numeric and text column in every month of ``time``, against the first month.

    Numbers are binned at the first month's deciles, texts by value, missing
    values in a bin of their own.  Columns whose names start with one of
    ``spared`` are left out, as are rows without a time.
    """
    spark = df.sparkSession
    specs = [s for s in column_specs(df) if (s.numeric or s.kind == "string") and not s.name.lower().startswith(spared)]
    if not specs:
        return spark.createDataFrame([], "month date, column_name string, psi double")
    month = F.trunc(F.to_date(qcol(time)), "month").cast("string")
    freq = stored(frequency_table(cells_of(df.where(qcol(time).isNotNull()), month, specs)))
    first = F.col("ds") == F.lit(freq.agg(F.min("ds")).first()[0])

    edges = bin_edges(freq.where(first & F.col("v").isNotNull()))
    number = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda edge: edge < F.col("v")))
    value = F.when(F.col("v").isNotNull(), number.cast("string")).otherwise(F.coalesce("k", F.lit("")))
    counts = freq.join(F.broadcast(edges), "pos", "left").groupBy(
        "ds", "pos", F.col("k").isNull().alias("missing"), value.alias("bin")).agg(F.sum("cnt").alias("n"))
    counts = stored(counts)
    rows = counts.groupBy("ds", "pos").agg(F.sum("n").alias("rows"))
    shares = counts.join(F.broadcast(rows), ["ds", "pos"]).withColumn("share", F.col("n") / F.col("rows"))

    # Bins that a month leaves empty are all of the first month's but those it fills.
    least = F.lit(LEAST_SHARE)
    before = shares.where(first).select("pos", "missing", "bin", F.col("share").alias("before"))
    emptied = before.groupBy("pos").agg(F.sum(_shift(least, F.col("before"))).alias("emptied"))
    filled = shares.join(before, ["pos", "missing", "bin"], "left").groupBy("ds", "pos").agg(
        F.sum(_shift(F.col("share"), F.coalesce("before", least))).alias("shift"),
        F.coalesce(F.sum(_shift(least, F.col("before"))), F.lit(0.0)).alias("not_emptied"))
    psi = F.greatest(F.col("shift") + F.col("emptied") - F.col("not_emptied"), F.lit(0.0))
    names = spark.createDataFrame([(s.position, s.name) for s in specs], "pos int, column_name string")
    return filled.join(F.broadcast(emptied), "pos").join(F.broadcast(names), "pos").select(
        F.to_date("ds").alias("month"), "column_name", F.when(first, 0.0).otherwise(psi).alias("psi"))
