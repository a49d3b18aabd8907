"""Streaming loads and daily quality figures of installment payments.

Both jobs read a folder of Parquet files as a stream, in file arrival
order, and keep their progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import complete_outputs


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def load_without_repeats(spark: SparkSession, source: str, target: str, checkpoint: str,
                         schema: T.StructType, arrival: str = "loaded_at", files_per_batch: int = 1) -> None:
    """Append arriving rows to ``target`` keeping one row of each group of
    identical rows, in whatever order and however late they arrive.

    Each micro-batch is compared with the rows that earlier batches stored for
    the same span of arrival times.  Rows mostly come in arrival order, so
    Parquet statistics rule out nearly all earlier files.  Every batch writes
    its own folder, so a replayed one repeats nothing.  Runs until the folder
    is drained; :func:`read_loaded` reads the result.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_stored", F.lit(False))
        earlier = [b for b in complete_outputs(spark, target) if b < batch_id]
        if earlier:
            first, last, undated = batch.agg(F.min(arrival), F.max(arrival), F.count_if(qcol(arrival).isNull())).first()
            same = qcol(arrival).between(F.lit(first), F.lit(last))
            same = same | qcol(arrival).isNull() if undated else same
            stored = spark.read.schema(schema).parquet(*[f"{target}/{b}" for b in earlier]).where(same)
            rows = rows.unionByName(stored.withColumn("_stored", F.lit(True)))
        new = rows.groupBy(*[qcol(c) for c in batch.columns]).agg(F.max("_stored").alias("_stored")).where("NOT _stored")
        new.drop("_stored").write.mode("overwrite").parquet(f"{target}/{batch_id}")

    query = (
        _stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_loaded(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`load_without_repeats` has stored."""
    return spark.read.schema(schema).parquet(*[f"{target}/{b}" for b in complete_outputs(spark, target)])


def daily_figures(rows: DataFrame, event: str = "paid_at", arrival: str = "loaded_at") -> DataFrame:
    """Per calendar day of the event time: rows, missing payments, repeated
    rows, underpayments, paid total and rows arriving over 24 hours late."""
    cols = [c for c in rows.columns if c not in ("paid_month", "batch")]
    day = F.to_date(qcol(event))
    base = rows.select(*[qcol(c) for c in cols]).withColumn("paid_day", day)
    main = base.groupBy("paid_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("amt_payment").isNull()).alias("missing_payment"),
        F.count_if(F.col("amt_payment") < F.col("amt_instalment")).alias("underpaid"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("paid_total"),
        F.count_if(qcol(arrival) > qcol(event) + F.expr("INTERVAL 24 HOURS")).alias("late_rows"),
    )
    repeats = base.groupBy("paid_day", *[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "paid_day").agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
    return main.join(repeats, "paid_day").select(
        F.col("paid_day").cast("timestamp_ntz").alias("window_start"),
        F.col("row_count").cast("long"), F.col("missing_payment").cast("long"),
        F.col("repeated_rows").cast("long"), F.col("underpaid").cast("long"),
        F.col("paid_total").cast("double"), F.col("late_rows").cast("long"),
        F.date_format("paid_day", "yyyy-MM").alias("paid_month"),
    )


def monitor_daily_quality(spark: SparkSession, source: str, out: str, checkpoint: str,
                          schema: T.StructType, event: str = "paid_at", files_per_batch: int = 1) -> None:
    """Keep ``out/daily`` (one row per day of ``event``, stored by month) up
    to date as rows arrive, however late.

    Each micro-batch is landed under ``out/rows/batch=<id>`` partitioned by
    month (rewriting the same batch is harmless).  Once all waiting files have
    landed, the months that they touched are recomputed from the landed rows
    and overwritten in place, so a month is read once however many batches
    brought rows for it.  ``out/counted`` notes the last batch in the figures;
    after a stop in between, the next run makes up for it.
    Months keep the file count modest; days of a very large stream could
    take their place.
    """
    rows_path = f"{out}/rows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("paid_month", F.date_format(qcol(event), "yyyy-MM"))
        landed.write.mode("overwrite").partitionBy("paid_month").parquet(f"{rows_path}/batch={batch_id}")

    query = (
        _stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()

    counted = max(complete_outputs(spark, f"{out}/counted"), default=-1)
    last = max(complete_outputs(spark, rows_path), default=-1)
    if last == counted:
        return
    landed = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("paid_month", T.StringType())])
    rows = spark.read.schema(landed).option("basePath", rows_path).parquet(rows_path)
    months = [r[0] for r in rows.where(F.col("batch") > counted).select("paid_month").distinct().collect()]
    touched = rows.where(F.col("paid_month").isin(months))
    (daily_figures(touched, event).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("paid_month").parquet(f"{out}/daily"))
    spark.range(0).write.mode("overwrite").parquet(f"{out}/counted/{last}")


def read_daily_quality(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/daily").select(
        "window_start", "row_count", "missing_payment", "repeated_rows", "underpaid", "paid_total", "late_rows")
