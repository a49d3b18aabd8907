"""Jobs that answer uploads and compare each with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import half_even
from tablewise.plans.common import job_folder, read_table
from tablewise.plans.ingest import LoadedUploads, upload_profiles

REPLY = ("file_id bigint, file_name string, file_size bigint, quality_score double, grade string, row_count bigint, column_count int, "
         "numeric_columns int, categorical_columns int, datetime_columns int, missing_cells bigint, missing_pct double, "
         "duplicate_rows bigint, anomalies bigint, data_types array<struct<column_name: string, data_type: string>>, "
         "quick_stats array<struct<column_name: string, min: double, max: double, mean: double, median: double, std: double>>, "
         "preview array<array<string>>")


def schema_changes(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns that appeared, vanished or changed type since a feed's last file.

    ``files`` holds ``file_id, file_name, uploaded_at``; ``columns`` holds
    ``file_id, column_name, data_type, non_null``.  Files belong to one feed when
    their names differ only in case, extension and a number or date at the end.
    A column without values has no type to compare.
    """
    stem = F.regexp_replace("file_name", r"\.[^.]*\z", "")
    feed = Window.partitionBy(F.lower(F.regexp_replace(stem, r"[0-9_\s-]+\z", ""))).orderBy("uploaded_at", "file_id")
    follows = files.select("file_id", F.lag("file_id").over(feed).alias("previous_file_id")).where("previous_file_id IS NOT NULL")
    new = columns.join(follows, "file_id").select(
        "file_id", "previous_file_id", "column_name", F.col("data_type").alias("new_type"), F.col("non_null").alias("new_values"))
    old = columns.withColumnRenamed("file_id", "previous_file_id").join(follows, "previous_file_id").select(
        "file_id", "previous_file_id", "column_name", F.col("data_type").alias("old_type"), F.col("non_null").alias("old_values"))
    retyped = (F.col("old_type") != F.col("new_type")) & (F.col("old_values") > 0) & (F.col("new_values") > 0)
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").when(retyped, "retyped")
    return new.join(old, ["file_id", "previous_file_id", "column_name"], "full").withColumn("change", change).where(
        "change IS NOT NULL").select("file_id", "column_name", "previous_file_id", "change", "old_type", "new_type")


def upload_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every loaded upload's columns with those of its feed's last one."""
    files = read_table(spark, folder, "upload_files")
    loaded = LoadedUploads(files)
    known = files.select("file_id", "file_name", "uploaded_at").join(
        loaded.statuses.where("status = 'loaded'").select("file_id"), "file_id", "left_semi")
    return schema_changes(known, loaded.types)


def fast_replies(loaded: LoadedUploads) -> DataFrame:
    """One row for every loaded file: score, shape, column types, figures of the
    first five numeric columns and the first five rows."""
    numeric = F.col("data_type").isin("BIGINT", "DOUBLE")
    types = loaded.types.groupBy("file_id").agg(
        F.count_if(numeric).alias("numeric_columns"), F.count_if(F.col("data_type") == "STRING").alias("categorical_columns"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "column_name", "data_type"))),
                    lambda c: F.struct(c["column_name"], c["data_type"])).alias("data_types"))
    figures = [half_even(F.coalesce(c, F.lit(0.0)), 4).alias(c) for c in ("min", "max", "mean", "median", "std")]
    stats = loaded.columns.where("numeric AND missing < rows").groupBy(F.col("ds").cast("bigint").alias("file_id")).agg(
        F.transform(F.slice(F.sort_array(F.collect_list(F.struct("pos", F.struct(F.col("name").alias("column_name"), *figures).alias("of")))), 1, 5),
                    lambda c: c["of"]).alias("quick_stats"))
    rows = loaded.typed.where("row_no <= 5").groupBy("file_id", "row_no").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "value"))), lambda c: c["value"]).alias("cells"))
    preview = rows.groupBy("file_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("row_no", "cells"))), lambda r: r["cells"]).alias("preview"))
    sizes = loaded.statuses.select("file_id", "file_name", F.col("size").alias("file_size"))
    reply = upload_profiles(loaded).join(sizes, "file_id").join(types, "file_id").join(preview, "file_id").join(stats, "file_id", "left")
    return reply.withColumns({
        "datetime_columns": F.lit(0), "quick_stats": F.coalesce("quick_stats", F.array()),
        "missing_pct": 100.0 * F.col("missing_cells") / (F.col("row_count") * F.col("column_count")),
    }).select(*[F.col(c.name).cast(c.dataType) for c in _fields(loaded.spark)])


def _fields(spark: SparkSession) -> list:
    return spark.createDataFrame([], REPLY).schema.fields


def upload_reply(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reply to every loaded upload as JSON, and return the replies."""
    out = job_folder(spark, "upload_reply")
    fast_replies(LoadedUploads(read_table(spark, folder, "upload_files"))).write.json(out)
    return spark.read.schema(REPLY).json(out)
