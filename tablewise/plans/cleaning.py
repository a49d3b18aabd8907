"""Cleaning jobs over the credit tables of a folder.

Step jobs return the transformed table (or the step's per-column details)
and write their log, and where asked the transformed table, under the
job's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import clean, fitted
from tablewise.operators.profile import TableProfile
from tablewise.operators.report import write_json_document
from tablewise.operators.score import run_together, score_table
from tablewise.plans.common import job_folder, read_table
from tablewise.sources.files import write_csv


def _log_frame(spark: SparkSession, log: list[dict]) -> DataFrame:
    rows = [(i + 1, e["action"], e["column_name"], e["amount"]) for i, e in enumerate(log)]
    return spark.createDataFrame(rows, clean.LOG_SCHEMA)


def _keep_log(spark: SparkSession, job: str, step: clean.Step) -> str:
    folder = job_folder(spark, job)
    _log_frame(spark, step.log).coalesce(1).write.mode("overwrite").parquet(f"{folder}/log")
    return folder


def _step_table(spark, folder, table, job, fn) -> DataFrame:
    step = fn(read_table(spark, folder, table))
    _keep_log(spark, job, step)
    return step.df


def loan_drop_constant_columns(spark, folder):
    """loan_applications without its constant columns; the drops are logged."""
    return _step_table(spark, folder, "loan_applications", "drop_constant_columns", clean.drop_constant_columns)


def loan_drop_sparse_columns(spark, folder):
    return _step_table(spark, folder, "loan_applications", "drop_sparse_columns", clean.drop_sparse_columns)


def prior_impute_median(spark, folder):
    return _step_table(spark, folder, "prior_applications", "impute_median", clean.impute_median)


def loan_impute_mean(spark, folder):
    return _step_table(spark, folder, "loan_applications", "impute_mean", clean.impute_mean)


def loan_impute_mode(spark, folder):
    return _step_table(spark, folder, "loan_applications", "impute_mode", clean.impute_mode)


def prior_impute_tiered(spark, folder):
    return _step_table(spark, folder, "prior_applications", "impute_tiered", clean.impute_tiered)


def loan_drop_duplicate_rows(spark, folder):
    return _step_table(spark, folder, "loan_applications", "drop_duplicate_rows", clean.drop_duplicate_rows)


def _details_job(spark, folder, table, job, fn, schema, fields) -> DataFrame:
    step = fn(read_table(spark, folder, table))
    out = _keep_log(spark, job, step)
    step.df.write.mode("overwrite").parquet(f"{out}/table")
    rows = [tuple(d[f] for f in fields) for d in step.details]
    return spark.createDataFrame(rows, schema)


def bureau_cap_outliers(spark, folder):
    """Fences and changed values per capped column; writes the capped table."""
    return _details_job(spark, folder, "bureau_records", "cap_outliers", clean.cap_outliers,
                        "column_name string, lower double, upper double, changed bigint",
                        ["column_name", "lower", "upper", "changed"])


def bureau_robust_scale(spark, folder):
    return _details_job(spark, folder, "bureau_records", "robust_scale", clean.robust_scale,
                        "column_name string, median double, iqr double, divisor double",
                        ["column_name", "median", "iqr", "divisor"])


def loan_narrow_integers(spark, folder):
    return _details_job(spark, folder, "loan_applications", "narrow_integers", clean.narrow_integers,
                        "column_name string, min bigint, max bigint, target_type string, reference_type string",
                        ["column_name", "min", "max", "target_type", "reference_type"])


def loan_narrow_floats(spark, folder):
    return _details_job(spark, folder, "loan_applications", "narrow_floats", clean.narrow_floats,
                        "column_name string, max_abs_error double, narrowed boolean",
                        ["column_name", "max_abs_error", "narrowed"])


def loan_encode_categories(spark, folder):
    """Categorical marking of string columns with their dictionaries.  The
    numbered values are written beside the marked table."""
    df = read_table(spark, folder, "loan_applications")
    p = TableProfile(df)
    step = clean.encode_categories(df, p)
    out = _keep_log(spark, "encode_categories", step)
    step.df.write.mode("overwrite").parquet(f"{out}/table")
    cats = [d["position"] for d in step.details if d["categorical"]]
    meta = spark.createDataFrame(
        [(d["position"], d["column_name"], d["distinct_count"], d["categorical"]) for d in step.details],
        "pos int, column_name string, distinct_count bigint, categorical boolean",
    )
    clean.category_codes(p, cats).write.parquet(f"{out}/dictionary")
    codes = spark.read.schema("pos int, value string, code bigint").parquet(f"{out}/dictionary")
    dictionaries = codes.groupBy("pos").agg(F.sort_array(F.collect_list("value")).alias("dictionary"))
    return meta.join(dictionaries, "pos", "left").orderBy("pos").select(
        "column_name", "distinct_count", "categorical", "dictionary")


def loan_clean_full(spark, folder):
    """loan_applications through the six-step cleaner."""
    result = clean.clean_table(read_table(spark, folder, "loan_applications"))
    return result.df


def loan_clean_basic(spark, folder):
    return clean.clean_basic(read_table(spark, folder, "loan_applications"))


def loan_cleaning_log(spark, folder):
    result = clean.clean_table(read_table(spark, folder, "loan_applications"))
    return result.log_frame()


def cleaning_summary(df: DataFrame, result: clean.CleaningResult) -> dict:
    """Shape, logical bytes and rescored quality before and after cleaning,
    each side measured by its own profile."""
    before = result.input_profile
    after = TableProfile(result.df, "cleaned")
    s0, s1 = run_together(lambda: score_table(before), lambda: score_table(after))
    bytes_before = sum(c["bytes"] for c in before.basic_columns)
    bytes_after = sum(c["bytes"] for c in after.basic_columns)
    summary = {
        "rows_before": before.row_count, "rows_after": after.row_count,
        "columns_before": before.column_count, "columns_after": after.column_count,
        "bytes_before": bytes_before, "bytes_after": bytes_after, "bytes_removed": bytes_before - bytes_after,
        "score_before": float(s0["quality_score"]), "grade_before": s0["grade"],
        "score_after": float(s1["quality_score"]), "grade_after": s1["grade"],
        "transformations": len(result.log),
    }
    after.release()
    return summary


def loan_cleaning_report(spark, folder):
    df = read_table(spark, folder, "loan_applications")
    s = cleaning_summary(df, clean.clean_table(df))
    keys = ["rows_before", "rows_after", "columns_before", "columns_after", "bytes_before", "bytes_after",
            "bytes_removed", "score_before", "score_after"]
    return spark.createDataFrame([tuple(s[k] for k in keys)],
                                 "rows_before bigint, rows_after bigint, columns_before int, columns_after int, "
                                 "bytes_before bigint, bytes_after bigint, bytes_removed bigint, "
                                 "score_before double, score_after double")


def clean_dataset(spark: SparkSession, df: DataFrame, out: str) -> dict:
    """Clean ``df``, write the cleaned table as CSV, the ordered log as
    Parquet and the cleaning report as JSON under ``out``; the input is only
    read."""
    result = clean.clean_table(df)
    write_csv(result.df, f"{out}/cleaned_csv")
    result.log_frame().coalesce(1).write.mode("overwrite").parquet(f"{out}/cleaning_log")
    summary = cleaning_summary(df, result)
    write_json_document(spark, {**summary, "log": result.log}, f"{out}/cleaning_report.json")
    return summary


def clean_dataset_job(spark, folder):
    """Clean loan_applications end to end and report shape and score before and after."""
    df = read_table(spark, folder, "loan_applications")
    s = clean_dataset(spark, df, job_folder(spark, "clean_dataset"))
    return spark.createDataFrame(
        [(s["rows_before"], s["columns_before"], s["rows_after"], s["columns_after"],
          s["rows_before"] - s["rows_after"], s["columns_before"] - s["columns_after"],
          s["score_before"], s["grade_before"], s["score_after"], s["grade_after"], s["transformations"])],
        "rows_before bigint, columns_before int, rows_after bigint, columns_after int, rows_removed bigint, "
        "columns_removed int, score_before double, grade_before string, score_after double, grade_after string, "
        "transformations int",
    )


#: Applications from this day on are cleaned by what earlier ones showed.
FITTED_UNTIL = "2026-01-01"


def clean_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the cleaner on past applications, store its figures, and write the
    new applications as these figures clean them.  Returns the figures with the
    number of cells that they changed."""
    out = job_folder(spark, "clean_new_applications")
    rows = read_table(spark, folder, "loan_applications")
    is_past = F.coalesce(F.col("applied_at") < F.lit(FITTED_UNTIL).cast("timestamp_ntz"), F.lit(False))
    fitted.fit_cleaner(rows.where(is_past), ("sk_id_curr", "target", "applied_at")).coalesce(1).write.parquet(f"{out}/figures")
    figures, new = spark.read.parquet(f"{out}/figures"), rows.where(~is_past)
    fitted.clean_fitted(new, figures).write.parquet(f"{out}/cleaned")
    return fitted.changed_cells(new, figures)
