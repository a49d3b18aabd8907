"""Ingest jobs: uploaded files, CSV and workbook scans, sinks, stored
reports and the table inventory."""

from __future__ import annotations

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.types import kind
from tablewise.operators import report
from tablewise.operators.profile import dataset_columns, frequency_table
from tablewise.operators.score import score_frame
from tablewise.functions.storage import shared_folder, stored
from tablewise.plans.common import job_folder, read_table
from tablewise.sources import uploads
from tablewise.sources.files import write_csv


class LoadedUploads:
    """A set of uploaded files, parsed once, with their typed cells."""

    def __init__(self, files: DataFrame):
        self.spark = files.sparkSession
        self.files = files
        self.parsed = stored(uploads.parse_uploads(files))
        self.statuses = uploads.file_statuses(self.parsed)

    @cached_property
    def typed(self) -> DataFrame:
        return stored(uploads.typed_cells(self.parsed))

    @cached_property
    def types(self) -> DataFrame:
        return stored(uploads.inferred_types(self.parsed))

    @cached_property
    def frequencies(self) -> DataFrame:
        """Every value of every column with its number of occurrences."""
        return stored(frequency_table(uploads.upload_cells_for_profile(self.typed)))

    @cached_property
    def columns(self) -> DataFrame:
        """Statistics of every column of every loaded file."""
        names = self.types.select(F.col("file_id").cast("string").alias("ds"), "pos", F.col("column_name").alias("name"),
                                  F.col("data_type").isin("BIGINT", "DOUBLE").alias("numeric"))
        most = int(self.statuses.agg(F.max("row_count")).first()[0] or 0)
        return stored(dataset_columns(self.frequencies, names, most))


def _uploads(spark: SparkSession, folder: str) -> LoadedUploads:
    return LoadedUploads(read_table(spark, folder, "upload_files"))


def upload_ingest(spark, folder):
    """Load every uploaded file into its own typed table and report one status per file."""
    loaded = _uploads(spark, folder)
    uploads.write_tables(loaded.parsed, loaded.types, job_folder(spark, "upload_ingest") + "/tables")
    ok = F.col("status") == "loaded"
    return loaded.statuses.select("file_id", "file_name", "file_format", "status", F.when(ok, F.col("row_count")).alias("row_count"),
                                  F.when(ok, F.col("column_count")).alias("column_count"))


def ingest_manifest(spark, folder):
    """Reader route and parse status of every uploaded file."""
    reader = F.when(F.col("extension") == ".csv", "csv").when(F.col("extension").isin(".xlsx", ".xls"), "excel")
    status = (F.when(reader.isNull(), "unsupported").when(F.col("size") == 0, "empty")
              .when(F.col("extension") == ".xls", "unreadable").when(F.col("status") == "loaded", "ok").otherwise(F.col("status")))
    return _uploads(spark, folder).statuses.select(
        "file_id", "extension", reader.alias("reader"), status.alias("status"),
        F.when(status == "ok", F.col("row_count")).alias("row_count"))


def _scan(loaded: LoadedUploads, fmt: str) -> DataFrame:
    """Column rows of the loaded and header-only files of one format."""
    files = loaded.parsed.where(F.col("file_format") == fmt)
    cols = loaded.types.join(files.where("status = 'loaded'").select("file_id", F.size("rows").alias("n")), "file_id").select(
        "file_id", "column_name", F.col("pos").alias("position"), "data_type", "non_null", F.col("n").cast("bigint").alias("row_count"))
    # Header-only files keep their columns, typed STRING with no values.
    none = F.lit(0).cast("bigint")
    return cols.unionByName(files.where("status = 'empty'").select(
        "file_id", F.posexplode("names").alias("position", "column_name")).select(
        "file_id", "column_name", (F.col("position") + 1).alias("position"), F.lit("STRING").alias("data_type"),
        none.alias("non_null"), none.alias("row_count")))


def csv_scan(spark, folder):
    """Per CSV file and header column: position, inferred type, non-null count and rows."""
    return _scan(_uploads(spark, folder), "csv")


def excel_scan(spark, folder):
    """Per workbook and header column: position, inferred type, non-null count and rows."""
    return _scan(_uploads(spark, folder), "xlsx")


def csv_encoding_fallback(spark, folder):
    """Detected encoding, header line and data rows of each non-empty CSV file."""
    loaded = _uploads(spark, folder)
    return loaded.statuses.where((F.col("file_format") == "csv") & F.col("encoding").isNotNull()).select(
        "file_id", "encoding", "header", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def bounded_rows(loaded: LoadedUploads, cap: int | None = None) -> DataFrame:
    """Every data row of every loaded CSV file, or the first ``cap`` rows in
    (file, row) order when a cap is given."""
    ok = loaded.statuses.where((F.col("file_format") == "csv") & (F.col("status") == "loaded")).select("file_id")
    rows = loaded.typed.where(F.col("pos") == 1).join(ok, "file_id", "left_semi").select(
        "file_id", F.col("row_no").alias("row_number"),
        F.expr("try_cast(trim(value) as bigint)").alias("sk_id_curr"))
    if cap is not None:
        rows = rows.orderBy("file_id", "row_number").limit(cap)
    return rows


def csv_bounded_scan(spark, folder):
    return bounded_rows(_uploads(spark, folder))


# -- per-file quality -----------------------------------------------------------


def upload_profiles(loaded: LoadedUploads) -> DataFrame:
    """Per loaded file: shape, missing cells, repeated rows, anomalies, score and grade.

    Repeated rows come from one grouping of row digests; the score is computed
    per file by Spark expressions.
    """
    ok = loaded.statuses.where(F.col("status") == "loaded").select("file_id", "row_count", "column_count")
    col_stats, typed = loaded.columns, loaded.typed
    # Hashes of a row's cells, each with its place, add up to one digest in any order.
    cells = uploads.upload_cells_for_profile(typed).select(
        "ds", "row_no", *[F.xxhash64(F.lit(i), "pos", "k").alias(f"h{i}") for i in range(2)])
    rows = cells.groupBy("ds", "row_no").agg(F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1"))
    dups = rows.groupBy("ds", "h0", "h1").agg(F.count("*").alias("n")).groupBy("ds").agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
    lname = F.lower(F.col("name"))
    viol = typed.groupBy(F.col("file_id").cast("string").alias("ds")).agg(
        F.count_if((lname == "days_birth") & (F.col("dval") > 0)).alias("birth_positive"),
        F.count_if((lname == "days_birth") & (F.col("dval") < -43800)).alias("age_over"),
        F.count_if((lname == "days_employed") & (F.col("dval") > 0)).alias("employed_positive"),
        F.count_if((lname == "amt_income_total") & (F.col("dval") > 1e8)).alias("income_excessive"),
    )
    scores = score_frame(col_stats, dups, viol)
    per_file = col_stats.groupBy("ds").agg(F.sum("missing").alias("missing_cells"),
                                           F.sum(F.when(F.col("numeric"), F.col("outliers"))).alias("anomalies"))
    return (
        ok.select(F.col("file_id").cast("string").alias("ds"), "file_id", "row_count", "column_count")
        .join(per_file, "ds").join(scores.select("ds", "duplicate_rows", "quality_score", "grade"), "ds")
        .select("file_id", F.col("row_count").cast("long"), F.col("column_count").cast("long"),
                F.col("missing_cells").cast("long"), F.col("duplicate_rows").cast("long"),
                F.coalesce(F.col("anomalies"), F.lit(0)).cast("long").alias("anomalies"),
                F.col("quality_score").cast("double"), "grade")
    )


# -- sinks, stored reports, inventory ---------------------------------------------


def csv_sink(spark, folder):
    """Write loan_applications as CSV and report what was written."""
    df = read_table(spark, folder, "loan_applications")
    path = job_folder(spark, "csv_sink")
    write_csv(df, path)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    header = ",".join(back.columns)
    return spark.createDataFrame([(back.count(), len(back.columns), header)],
                                 "rows_written bigint, columns_written int, header string")


def data_fingerprint(df: DataFrame) -> str:
    """Equal for equal rows in any order, also when some repeat."""
    columns = [F.to_json(qcol(f.name)) if kind(f.dataType) == "other" else qcol(f.name) for f in df.schema.fields]
    n, total = df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{df.schema.simpleString()} {n} {total}"


def stored_report(spark: SparkSession, df: DataFrame, path: str, name: str) -> dict:
    """The table's stored short report, computed and stored only when absent
    or made from other data."""
    fingerprint = hashlib.sha256(data_fingerprint(df).encode()).hexdigest()
    try:
        known = report.read_json_document(spark, path)
        if known.get("data") == fingerprint:
            return known
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
    d = report.fast_report_dict(report.TableProfile(df, name))
    doc = {"table_name": name, "row_count": d["row_count"], "column_count": d["column_count"],
           "quality_score": d["quality_score"], "grade": d["grade"], "data": fingerprint}
    report.write_json_document(spark, doc, path)
    return report.read_json_document(spark, path)


def report_store(spark: SparkSession, folder: str) -> str:
    """The stable folder of stored reports for the tables of ``folder``."""
    digest = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/tablewise/report_store/{digest}"


def report_json_roundtrip(spark, folder, store: str | None = None):
    """Reports of two tables, reloaded from JSON when stored, else computed
    and stored; a second run reads what the first one stored."""
    store = store or report_store(spark, folder)
    rows = []
    for name in ("loan_applications", "bureau_records"):
        d = stored_report(spark, read_table(spark, folder, name), f"{store}/{name}.json", name)
        rows.append((d["table_name"], d["row_count"], d["column_count"], float(d["quality_score"]), d["grade"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, "
                                       "quality_score double, grade string")


INVENTORY_TABLES = ["loan_applications", "prior_applications", "bureau_records", "installment_payments",
                    "card_balances", "upload_files", "quality_policies"]


def dataset_inventory(spark, folder, names=INVENTORY_TABLES):
    """Rows, columns, first ten column names and stored bytes of each table."""
    parts = []
    for name in names:
        df = read_table(spark, folder, name)
        cols = df.columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                F.lit(len(cols)).alias("column_count"),
                F.array(*[F.lit(c) for c in cols[:10]]).alias("first_columns"),
            ).crossJoin(
                df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
                .distinct().agg(F.sum("s").cast("long").alias("size_bytes"))
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
