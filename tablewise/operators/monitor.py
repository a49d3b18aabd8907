"""Verification of stored quality reports and the monitoring summary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.profile import TableProfile
from tablewise.operators.report import FAST_METRICS, fast_report_dict

VERIFY_SCHEMA = ("table_name string, metrics int, agreeing int, accuracy_pct double, passed boolean, "
                 "discrepancies array<string>")


def _agrees(stored, fresh, rel: float = 1e-9) -> bool:
    if stored is None or fresh is None:
        return stored is None and fresh is None
    if isinstance(fresh, float) or isinstance(stored, float):
        try:
            a, b = float(stored), float(fresh)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return stored == fresh


def verify_report(df: DataFrame, stored: dict, name: str, metrics=FAST_METRICS) -> dict:
    """Recompute the short report of ``df`` on all rows and compare it
    metric by metric with ``stored``."""
    fresh = fast_report_dict(TableProfile(df, name))
    bad = sorted(m for m in metrics if not _agrees(stored.get(m), fresh.get(m)))
    agreeing = len(metrics) - len(bad)
    return {"table_name": name, "metrics": len(metrics), "agreeing": agreeing,
            "accuracy_pct": 100.0 * agreeing / len(metrics), "passed": not bad, "discrepancies": bad}


def verification_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["table_name"], r["metrics"], r["agreeing"], r["accuracy_pct"], r["passed"], r["discrepancies"])
         for r in results], VERIFY_SCHEMA)


def monitoring_summary(results: DataFrame) -> DataFrame:
    """Checks, failures and mean accuracy per table plus an overall row
    (table_name null), from stored verification results."""
    return results.rollup("table_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failures"),
        F.avg("accuracy_pct").alias("mean_accuracy_pct"),
    ).select("table_name", F.col("checks").cast("long"), F.col("failures").cast("long"), "mean_accuracy_pct")
