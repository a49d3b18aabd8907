"""Stored full reports of uploaded files, made once for each content."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import plain_number_text
from tablewise.functions.storage import complete_outputs
from tablewise.plans.common import job_folder, read_table
from tablewise.plans.ingest import LoadedUploads, report_store, upload_profiles
from tablewise.sources import uploads

FIGURES = ("row_count bigint, column_count bigint, missing_cells bigint, duplicate_rows bigint, anomalies bigint, "
           "quality_score double, grade string")
COLUMNS = ("columns array<struct<position: int, column_name: string, data_type: string, semantic_type: string, "
           "missing_count: bigint, distinct_count: bigint, min: double, max: double, mean: double, median: double, "
           "std: double, outliers: bigint, top_values: array<struct<value: string, count: bigint>>>>")


def full_reports(loaded: LoadedUploads) -> DataFrame:
    """``file_id``, ``digest`` of the content and ``report``, as JSON, of every
    loaded file: its figures, and each column's with its top values."""
    stats = loaded.columns.join(loaded.types.select(F.col("file_id").cast("string").alias("ds"), "pos", "data_type"), ["ds", "pos"])
    ratio = F.col("distinct") / F.col("rows")
    kind = F.when(~F.col("numeric"), "text").when((F.col("distinct") < 50) & (ratio < 0.05), "categorical_candidate").otherwise("numeric")
    stats = stats.withColumn("semantic_type", kind)

    # The row limit of a window applies before its shuffle too.
    listed = stats.where((F.col("semantic_type") != "numeric") & (ratio <= 0.95)).select("ds", "pos", "data_type")
    text = F.when(F.col("data_type") == "DOUBLE", plain_number_text(F.col("v"))).otherwise(F.col("k"))
    order = Window.partitionBy("ds", "pos").orderBy(F.desc("cnt"), "value")
    top = loaded.frequencies.where("k IS NOT NULL").join(listed, ["ds", "pos"]).select("ds", "pos", "cnt", text.alias("value")).withColumn(
        "rank", F.row_number().over(order)).where("rank <= 10").groupBy("ds", "pos").agg(F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "value", F.col("cnt").alias("count")))),
            lambda x: F.struct(x["value"], x["count"])).alias("top_values"))
    figures = [F.when(F.col("numeric"), F.col(c)).alias(c) for c in ("min", "max", "mean", "median", "std", "outliers")]
    columns = stats.join(top, ["ds", "pos"], "left").select("ds", F.struct(
        F.col("pos").alias("position"), F.col("name").alias("column_name"), "data_type", "semantic_type",
        F.col("missing").alias("missing_count"), F.col("distinct").alias("distinct_count"), *figures,
        F.coalesce("top_values", F.array()).alias("top_values")).alias("column"))
    per_file = columns.groupBy(F.col("ds").cast("bigint").alias("file_id")).agg(F.sort_array(F.collect_list("column")).alias("columns"))
    return upload_profiles(loaded).join(per_file, "file_id").join(loaded.statuses.select("file_id", "digest"), "file_id").select(
        "file_id", "digest", F.to_json(F.struct(*[f.split()[0] for f in FIGURES.split(", ")], "columns")).alias("report"))


def archived_reports(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """``file_id``, ``digest`` and ``report`` of every loaded file in ``files``.

    Reports that ``store`` has for a file and its present content are read;
    the other files, and only they, are parsed, written as their own typed
    tables under ``store`` and reported on.  Every run adds a folder of its own,
    which counts from the moment that it is complete.
    """
    files = files.withColumn("digest", F.sha2(F.coalesce("content", F.lit(b"")), 256))
    schema, wanted = "file_id bigint, digest string, report string", files.select("file_id", "digest")

    def known() -> DataFrame:
        runs = [f"{store}/reports/{n}" for n in complete_outputs(spark, f"{store}/reports")]
        found = spark.read.schema(schema).json(runs) if runs else spark.createDataFrame([], schema)
        return found.dropDuplicates(["file_id", "digest"])

    new = files.join(known().select("file_id", "digest"), ["file_id", "digest"], "left_anti").drop("digest")
    if not new.isEmpty():
        loaded = LoadedUploads(new)
        uploads.write_tables(loaded.parsed, loaded.types, f"{store}/tables")
        # A file that holds no table is known by an empty report.
        every = loaded.statuses.select("file_id", "digest").join(full_reports(loaded).drop("digest"), "file_id", "left")
        every.write.json(f"{store}/reports/{uuid.uuid4().int >> 65}")
    return known().join(wanted, ["file_id", "digest"], "left_semi").where("report IS NOT NULL")


def report_columns(reports: DataFrame) -> DataFrame:
    """One row for each column of the files that ``reports`` are about."""
    return reports.select("file_id", F.inline(F.from_json("report", COLUMNS)["columns"]))


def upload_report_archive(spark, folder, store: str | None = None):
    """Every column of every upload, from the stored full reports."""
    store = store or f"{report_store(spark, folder)}/uploads"
    return report_columns(archived_reports(spark, read_table(spark, folder, "upload_files"), store))


def upload_quality_report(spark, folder):
    """Score every loaded upload on all its rows.  Stores the full reports and
    how their shapes and missing cells agree with a count over the files' cells."""
    loaded = LoadedUploads(read_table(spark, folder, "upload_files"))
    out = job_folder(spark, "upload_quality_report")
    full_reports(loaded).write.json(f"{out}/reports")
    reports = spark.read.schema("file_id bigint, digest string, report string").json(f"{out}/reports")
    result = reports.select("file_id", F.from_json("report", FIGURES).alias("r")).select("file_id", "r.*")
    counted = loaded.typed.groupBy("file_id").agg(
        F.max("row_no").alias("row_count"), F.max("pos").cast("bigint").alias("column_count"),
        F.count_if(F.col("value").isNull()).alias("missing_cells"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in counted.columns]
    result.alias("r").join(counted.alias("c"), F.col("r.file_id") == F.col("c.file_id"), "full").select(
        F.coalesce("r.file_id", "c.file_id").alias("file_id"), (same[0] & same[1] & same[2] & same[3]).alias("passed"),
    ).write.parquet(f"{out}/verification")
    result.select("file_id", "row_count", "column_count").write.parquet(f"{out}/registered")
    return result
