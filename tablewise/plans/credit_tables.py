"""Jobs over all five credit tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import stored
from tablewise.operators.drift import monthly_drift
from tablewise.operators.features import NO_DATE
from tablewise.operators.references import find_references
from tablewise.operators.score import range_rules, run_together
from tablewise.operators.spellings import spelling_variants, with_standard_spellings
from tablewise.operators.trend import monthly_quality
from tablewise.operators.validate import set_apart, with_failed_rules
from tablewise.plans.common import job_folder, read_table

#: Each table with the column that says when its rows came about.
EVENT_TIMES = {
    "loan_applications": "applied_at",
    "prior_applications": "decided_at",
    "bureau_records": "reported_at",
    "installment_payments": "paid_at",
    "card_balances": "snapshot_at",
}


def _of_each_table(work) -> DataFrame:
    """``work(table name)`` for all tables at the same time, with their names."""
    def named(name: str):
        return lambda: work(name).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, run_together(*map(named, EVENT_TIMES)))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Score every month of every table, next to the month before it, so that
    a drop in quality shows when it starts."""
    months = _of_each_table(lambda name: stored(monthly_quality(read_table(spark, folder, name), EVENT_TIMES[name])))
    earlier = F.lag("quality_score").over(Window.partitionBy("table_name").orderBy("month"))
    return months.withColumn("previous_score", earlier)


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far every column has shifted in each month since the first, so that a
    scorecard built on old data is not trusted too long."""
    return _of_each_table(lambda name: monthly_drift(read_table(spark, folder, name), EVENT_TIMES[name], ("sk_id_",)))


def reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of the credit and the sales tables that hold another table's
    key, with dangling rows and the fan-out of a join."""
    names = [*EVENT_TIMES, "customer", "orders", "lineitem"]
    return find_references({name: read_table(spark, folder, name) for name in names})


def unify_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table with one spelling for text values that differ only in
    case or white space; returns the replacements."""
    out = job_folder(spark, "unify_spellings")

    def unify(name: str) -> DataFrame:
        rows = read_table(spark, folder, name)
        variants = stored(spelling_variants(rows))
        with_standard_spellings(rows, variants).write.parquet(f"{out}/{name}")
        return variants

    return _of_each_table(unify)


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows of every table that are plausible and belong to a known
    applicant and loan, and set the others apart; returns what these fail."""
    out = job_folder(spark, "validate_sources")
    loans, prior = (read_table(spark, folder, name) for name in ("loan_applications", "prior_applications"))
    applicant, loan = {"unknown_applicant": ("sk_id_curr", loans)}, {"unknown_loan": ("sk_id_prev", prior)}
    # A marked "no date" is not an implausible one.
    plausible = {rule: bad & (qcol(column) != NO_DATE) if rule == "employed_positive" else bad
                 for rule, column, bad, _ in range_rules(loans)}
    checks = {
        "loan_applications": (plausible, {}, F.lit(None)),
        "prior_applications": ({}, applicant, F.col("sk_id_prev")),
        "bureau_records": ({}, applicant, F.col("sk_id_bureau")),
        "installment_payments": ({}, applicant | loan, F.col("sk_id_prev")),
        "card_balances": ({}, applicant | loan, F.col("sk_id_prev")),
    }

    def check(name: str) -> DataFrame:
        rules, references, record = checks[name]
        failed = set_apart(with_failed_rules(read_table(spark, folder, name), rules, references), f"{out}/{name}")
        return failed.select("sk_id_curr", record.cast("bigint").alias("record_id"), "failed_rules")

    return _of_each_table(check)
