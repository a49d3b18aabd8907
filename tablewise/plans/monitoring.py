"""Monitoring jobs (stored-report verification and its summary), the
isolation-forest scan, and the golden record of many uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import monitor
from tablewise.operators.anomaly import isolation_forest_scores
from tablewise.operators.features import ratio_features
from tablewise.operators.profile import TableProfile
from tablewise.operators.report import fast_report_dict, read_json_document, write_json_document
from tablewise.operators.score import run_together
from tablewise.plans.common import job_folder, read_table
from tablewise.plans.ingest import LoadedUploads


def verify_tables(spark: SparkSession, folder: str, names: list[str], out: str) -> DataFrame:
    """Store each table's short report, verify it against a fresh
    recomputation, and append the results under ``out/verifications``.  The
    tables share the cluster instead of queueing."""
    def verify(name: str) -> dict:
        df, path = read_table(spark, folder, name), f"{out}/reports/{name}.json"
        profile = TableProfile(df, name)
        write_json_document(spark, fast_report_dict(profile), path)
        result = monitor.verify_report(df, read_json_document(spark, path), name)
        profile.release()
        return result

    frame = monitor.verification_frame(spark, run_together(*[partial(verify, name) for name in names]))
    frame.write.mode("append").parquet(f"{out}/verifications")
    return frame


def verify_report(spark, folder):
    """Verify the stored short reports of applications and bureau records."""
    return verify_tables(spark, folder, ["loan_applications", "bureau_records"], job_folder(spark, "verify_report"))


MONITORED = ["loan_applications", "prior_applications", "bureau_records", "installment_payments", "card_balances"]


def monitoring_summary(spark, folder):
    """Checks, failures and mean accuracy per table and overall."""
    out = job_folder(spark, "monitoring")
    verify_tables(spark, folder, MONITORED, out)
    return monitor.monitoring_summary(spark.read.parquet(f"{out}/verifications"))


def isolation_forest_outliers(spark, folder):
    """Isolation-forest anomaly score of every application, most anomalous flagged."""
    return isolation_forest_scores(read_table(spark, folder, "loan_applications"), "sk_id_curr")


def _row_keys(loaded: LoadedUploads, key: str) -> DataFrame:
    """``file_id``, ``row_no`` and ``__key`` of every row of a loaded upload
    that has a whole number in the key column, however that is capitalised."""
    return loaded.typed.where(F.lower(F.trim("name")) == key.lower()).groupBy("file_id", "row_no").agg(
        F.min_by(F.expr("try_cast(trim(value) as bigint)"), "pos").alias("__key")).where("__key IS NOT NULL")


def unkeyed_upload_rows(loaded: LoadedUploads, key: str = "sk_id_curr") -> DataFrame:
    """The cells of all rows that no golden record can take in, because they
    have no usable key: ``file_id, row_no, pos, name, value``."""
    ok = loaded.statuses.where(F.col("status") == "loaded").select("file_id")
    return loaded.typed.join(ok, "file_id", "left_semi").join(
        _row_keys(loaded, key), ["file_id", "row_no"], "left_anti").select("file_id", "row_no", "pos", "name", "value")


def consolidate_uploads(loaded: LoadedUploads, key: str = "sk_id_curr") -> DataFrame:
    """One golden row per key over every loaded upload.

    Cells of all files are keyed by the row's ``key`` value; per key and
    column the value of the earliest upload wins (then file id, then row),
    and the number of differing values and contributing files are counted.
    Columns take BIGINT when every file typed them BIGINT, DOUBLE when all
    were numeric, else STRING.  Ratio features are added when their inputs
    exist.  All aggregates are partial-then-final, so a key present in many
    files never gathers its cells in one task before the shuffle.  Rows without
    a key are left to :func:`unkeyed_upload_rows`.
    """
    files = loaded.files.select("file_id", "uploaded_at")
    ok = loaded.statuses.where(F.col("status") == "loaded").select("file_id")
    typed = loaded.typed.join(ok, "file_id", "left_semi")
    named_key = F.lower(F.trim("name")) == key.lower()
    cells = (typed.where(~named_key).join(_row_keys(loaded, key), ["file_id", "row_no"]).join(files, "file_id")
             .select("__key", "name", "value", "file_id", "row_no", "uploaded_at"))
    order = F.struct("uploaded_at", "file_id", "row_no")
    per_value = cells.where(F.col("value").isNotNull()).groupBy("__key", "name", "value").agg(
        F.min(order).alias("first_seen"))
    resolved = per_value.groupBy("__key", "name").agg(
        F.min_by("value", "first_seen").alias("value"), F.count(F.lit(1)).alias("n_values"))
    contrib = cells.groupBy("__key").agg(F.count_distinct("file_id").alias("sources"))
    types = loaded.types.join(ok, "file_id", "left_semi").groupBy("column_name").agg(
        F.bool_and(F.col("data_type") == "BIGINT").alias("all_int"),
        F.bool_and(F.col("data_type").isin("BIGINT", "DOUBLE")).alias("all_num")).collect()
    names = sorted(r["column_name"] for r in types if r["column_name"].strip().lower() != key.lower())
    kinds = {r["column_name"]: ("bigint" if r["all_int"] else "double" if r["all_num"] else "string") for r in types}
    wide = resolved.groupBy("__key").pivot("name", names).agg(F.first("value"))
    conflicts = resolved.groupBy("__key").agg(F.count_if(F.col("n_values") > 1).alias("conflicting_columns"))
    golden = wide.join(conflicts, "__key").join(contrib, "__key").select(
        F.col("__key").alias(key),
        *[(F.expr(f"try_cast(trim(`{n}`) as {kinds[n]})") if kinds[n] != "string" else F.col(f"`{n}`")).alias(n)
          for n in names],
        F.col("conflicting_columns").cast("int"), F.col("sources").cast("int"))
    with_ratios, _ = ratio_features(golden)
    return with_ratios


def uploaded_files_merge(spark, folder):
    """Golden record over all loaded uploads, keyed by applicant.  Rows without
    an applicant are written beside it."""
    loaded = LoadedUploads(read_table(spark, folder, "upload_files"))
    out = job_folder(spark, "uploaded_files_merge")
    golden = consolidate_uploads(loaded)
    golden.write.parquet(f"{out}/golden_record")
    unkeyed_upload_rows(loaded).write.parquet(f"{out}/rows_without_key")
    return spark.read.schema(golden.schema).parquet(f"{out}/golden_record")

