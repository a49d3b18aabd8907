"""Profiling, scoring and report jobs over the credit tables of a folder.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
They are thin: the work lives in :mod:`tablewise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import columns as cols
from tablewise.operators import report
from tablewise.operators import sample
from tablewise.operators.profile import TableProfile
from tablewise.operators.score import Policy, load_policies, policy_scores, quality_score
from tablewise.plans.common import job_folder, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- profile views ----------------------------------------------------------


def loan_table_overview(spark, folder):
    """Shape and column-type counts of loan_applications."""
    return cols.table_overview(_t(spark, folder, "loan_applications"))


def prior_missing_by_column(spark, folder):
    """Missing values per column of prior_applications."""
    return cols.missing_by_column(_t(spark, folder, "prior_applications"))


def prior_table_completeness(spark, folder):
    return cols.table_completeness(_t(spark, folder, "prior_applications"))


def installment_duplicate_rows(spark, folder):
    """Repeated rows of installment_payments (loaded-twice rows)."""
    return cols.duplicate_rows(_t(spark, folder, "installment_payments"))


def loan_fully_null_rows(spark, folder):
    """Applications missing occupation, external score and goods price together."""
    df = _t(spark, folder, "loan_applications").select("occupation_type", "ext_source_1", "amt_goods_price")
    return cols.fully_null_rows(df)


def bureau_column_cardinality(spark, folder):
    return cols.column_cardinality(_t(spark, folder, "bureau_records"))


def loan_empty_columns(spark, folder):
    return cols.empty_columns(_t(spark, folder, "loan_applications"))


def loan_constant_columns(spark, folder):
    return cols.constant_columns(_t(spark, folder, "loan_applications"))


def prior_candidate_id_columns(spark, folder):
    return cols.candidate_id_columns(_t(spark, folder, "prior_applications"))


def installment_low_variance_columns(spark, folder):
    return cols.low_variance_columns(_t(spark, folder, "installment_payments"))


def id_like_columns_of_applications(spark, folder):
    """ID-like text and categorical columns of prior and current applications."""
    return cols.id_like_columns({n: _t(spark, folder, n) for n in ("prior_applications", "loan_applications")})


def semantic_types_of_uploads_and_loans(spark, folder):
    return cols.semantic_types({n: _t(spark, folder, n) for n in ("loan_applications", "upload_files")})


def loan_numeric_summary(spark, folder):
    return cols.numeric_summary(_t(spark, folder, "loan_applications"))


def bureau_quick_stats(spark, folder):
    return cols.quick_stats(_t(spark, folder, "bureau_records"))


def bureau_iqr_outliers(spark, folder):
    return cols.iqr_outlier_counts(_t(spark, folder, "bureau_records"))


def loan_zscore_outliers(spark, folder):
    return cols.zscore_outlier_counts(_t(spark, folder, "loan_applications"))


def loan_correlation_pairs(spark, folder):
    return cols.correlation_pairs(_t(spark, folder, "loan_applications"))


def loan_target_balance(spark, folder):
    return cols.target_balance(_t(spark, folder, "loan_applications"))


def card_variation_coefficients(spark, folder):
    return cols.variation_coefficients(_t(spark, folder, "card_balances"))


def prior_data_footprint(spark, folder):
    return cols.data_footprint(_t(spark, folder, "prior_applications"))


def installment_approx_profile(spark, folder):
    """Single-pass sketch profile of the largest table."""
    return cols.approx_column_profile(_t(spark, folder, "installment_payments"))


# -- penalties and scores ----------------------------------------------------


def installment_duplicate_penalty(spark, folder):
    return report.duplicate_penalty_frame(_t(spark, folder, "installment_payments"))


def loan_constant_penalty(spark, folder):
    return report.constant_penalty_frame(_t(spark, folder, "loan_applications"))


def prior_missing_penalty(spark, folder):
    return report.missing_penalty_frame(_t(spark, folder, "prior_applications"))


def bureau_outlier_penalty(spark, folder):
    return report.outlier_penalty_frame(_t(spark, folder, "bureau_records"))


def loan_range_rules(spark, folder):
    return report.range_rules_frame(_t(spark, folder, "loan_applications"))


def loan_binary_rules(spark, folder):
    return report.binary_rules_frame(_t(spark, folder, "loan_applications"))


def loan_quality_score(spark, folder):
    """Penalties, score and grade of loan_applications under the default policy."""
    return quality_score(_t(spark, folder, "loan_applications"))


def bureau_policy_score(spark, folder, policy_id: int = 4):
    """bureau_records scored under one stored policy."""
    policies = _t(spark, folder, "quality_policies").where(f"policy_id = {int(policy_id)}")
    return policy_scores(_t(spark, folder, "bureau_records"), policies).select(
        "policy_id", "total_penalty", "quality_score", "grade")


def loan_policy_comparison(spark, folder):
    """loan_applications scored under every stored policy from one profile."""
    return policy_scores(_t(spark, folder, "loan_applications"), _t(spark, folder, "quality_policies")).select(
        "policy_id", "policy_name", "quality_score", "grade")


# -- issues, descriptions, charts, reports -----------------------------------


def loan_column_issues(spark, folder):
    return report.column_issues(_t(spark, folder, "loan_applications"))


def card_table_issues(spark, folder):
    return report.table_issues(_t(spark, folder, "card_balances"))


def loan_problem_columns(spark, folder, severity: str = "major"):
    return report.problem_columns(report.column_issues(_t(spark, folder, "loan_applications")), severity)


def loan_column_descriptions(spark, folder):
    return report.column_descriptions(_t(spark, folder, "loan_applications"))


def loan_dataset_description(spark, folder):
    return report.dataset_description(_t(spark, folder, "loan_applications"))


def installment_fast_report(spark, folder):
    return report.fast_report(_t(spark, folder, "installment_payments"))


def loan_full_report(spark, folder):
    """Full report of loan_applications, stored as JSON; returns its column section."""
    path = job_folder(spark, "full_report") + "/loan_applications.json"
    return report.full_report(_t(spark, folder, "loan_applications"), path, name="loan_applications")


def loan_top_values(spark, folder):
    return report.top_values(_t(spark, folder, "loan_applications"))


def loan_top_correlations(spark, folder):
    return report.top_correlations(_t(spark, folder, "loan_applications"))


def prior_top_missing_columns(spark, folder):
    return report.top_missing_columns(_t(spark, folder, "prior_applications"))


def bureau_top_outlier_columns(spark, folder):
    return report.top_outlier_columns(_t(spark, folder, "bureau_records"))


# -- samples -------------------------------------------------------------------


def loan_preview_rows(spark, folder):
    return sample.preview_rows(_t(spark, folder, "loan_applications"), ["sk_id_curr"])


def prior_schema_samples(spark, folder):
    return sample.schema_samples(_t(spark, folder, "prior_applications"), ["sk_id_prev"])


def installment_profile_sample(spark, folder):
    return sample.profile_sample(_t(spark, folder, "installment_payments"), size=100_000, seed=42)


def card_nonfinite_to_null(spark, folder):
    """Card balances with a payment ratio whose NaN and infinities become null."""
    from pyspark.sql import functions as F

    df = _t(spark, folder, "card_balances")
    ratio = F.col("amt_payment_current").cast("double") / F.col("amt_balance").cast("double")
    # IEEE division written out: 0/0 is NaN, x/0 is a signed infinity.
    with_ratio = df.withColumn(
        "payment_ratio",
        F.when(F.col("amt_payment_current").isNull() | F.col("amt_balance").isNull(), F.lit(None).cast("double"))
        .when(F.col("amt_balance") != 0, ratio)
        .when(F.col("amt_payment_current") == 0, F.lit(float("nan")))
        .when(F.col("amt_payment_current") > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf"))),
    )
    return sample.nonfinite_to_null(with_ratio)


def policy_list(spark, folder) -> list[Policy]:
    return load_policies(_t(spark, folder, "quality_policies"))


def loan_profile(spark, folder) -> TableProfile:
    return TableProfile(_t(spark, folder, "loan_applications"), "loan_applications")
