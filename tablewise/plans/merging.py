"""Feature, key-discovery and merge jobs over the credit tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import dictionary, features, merge
from tablewise.operators.report import write_json_document
from tablewise.plans.common import job_folder, read_table

MERGE_TABLES = ["loan_applications", "prior_applications", "bureau_records"]
KEY = "sk_id_curr"


def _sources(spark: SparkSession, folder: str, names=MERGE_TABLES) -> list[tuple[str, DataFrame]]:
    return [(n, read_table(spark, folder, n)) for n in names]


# -- features -----------------------------------------------------------------


def loan_ratio_features(spark, folder):
    df, _ = features.ratio_features(read_table(spark, folder, "loan_applications"))
    return df


def prior_sentinel_to_null(spark, folder):
    return features.sentinel_to_null(read_table(spark, folder, "prior_applications"))


def loan_one_hot_encode(spark, folder):
    """Indicators of all string values.  Writes the table with the numbers of
    each row's indicators in place of its strings, and the indicators beside it."""
    encoded, indicators = dictionary.one_hot_codes(read_table(spark, folder, "loan_applications"))
    out = job_folder(spark, "one_hot_encode")
    encoded.write.parquet(f"{out}/table")
    indicators.write.parquet(f"{out}/indicators")
    return spark.read.schema(indicators.schema).parquet(f"{out}/indicators").drop("code")


def installment_key_aggregates(spark, folder):
    return features.key_aggregates(read_table(spark, folder, "installment_payments"), KEY)


def installment_attach_key_aggregates(spark, folder):
    return features.attach_key_aggregates(read_table(spark, folder, "installment_payments"), KEY)


# -- key discovery ------------------------------------------------------------


def application_common_key_profile(spark, folder):
    return merge.common_key_profile(_sources(spark, folder, MERGE_TABLES[:2]))


def application_key_suitability(spark, folder):
    return merge.key_suitability(_sources(spark, folder, MERGE_TABLES[:2]))


def key_discovery_job(spark, folder):
    """Rank the columns shared by current and prior applications as merge keys."""
    return merge.key_discovery(_sources(spark, folder, MERGE_TABLES[:2]))


def merge_auto_key(spark, folder):
    key, score = merge.choose_merge_key(_sources(spark, folder))
    return spark.createDataFrame([(key, score)], "key_column string, score int")


# -- merges -------------------------------------------------------------------


def tag_loan_source(spark, folder):
    return merge.tag_source(read_table(spark, folder, "loan_applications"), "loan_applications")


def outer_merge_sources(spark, folder):
    """Full outer merge of the three credit tables, suffixing clashes by source number."""
    return merge.outer_merge(_sources(spark, folder), KEY, compare=False).df


def outer_merge_basic(spark, folder):
    return merge.outer_merge(_sources(spark, folder), KEY, suffix=merge.suffix_plain, compare=False).df


def duplicate_key_conflicts(spark, folder):
    m = merge.outer_merge(_sources(spark, folder), KEY)
    return spark.createDataFrame(
        [(s.step, s.rows_after, s.row_growth, s.duplicate_key_conflicts) for s in m.steps],
        "step int, rows_after bigint, row_growth bigint, duplicate_key_conflicts bigint",
    )


def value_conflicts(spark, folder):
    m = merge.outer_merge(_sources(spark, folder), KEY)
    return spark.createDataFrame(
        [(s.step, c, n) for s in m.steps for c, n in s.conflicts.items()],
        "step int, column_name string, conflicts bigint",
    )


def conflict_details(spark, folder):
    m = merge.outer_merge(_sources(spark, folder), KEY, details=True)
    frames = [f.drop("step") for f in m.conflict_frames]
    if not frames:
        return spark.createDataFrame([], "sk_id_curr bigint, column_name string, existing_value string, "
                                         "new_value string, resolution string")
    return reduce(lambda a, b: a.unionByName(b), frames)


def resolve_conflicts(spark, folder):
    m = merge.outer_merge(_sources(spark, folder), KEY, compare=False)
    return merge.resolve_conflicts(m)


def _golden(spark, folder):
    return merge.golden_record(_sources(spark, folder), KEY)


def merge_report(spark, folder):
    """Report on the golden record; here every column that no source has counts as created."""
    r = merge.merge_report(_golden(spark, folder))
    r |= {"features_created": len(r["new_columns"]), "feature_names": r["new_columns"][:10]}
    keys = ["total_rows", "total_columns", "sources", "joins", "duplicate_key_conflicts", "value_conflicts",
            "features_created", "feature_names", "completeness_pct", "duplicate_rows", "size_bytes"]
    return spark.createDataFrame(
        [tuple(r[k] for k in keys)],
        "total_rows bigint, total_columns int, sources int, joins int, duplicate_key_conflicts bigint, "
        "value_conflicts bigint, features_created int, feature_names array<string>, completeness_pct double, "
        "duplicate_rows bigint, size_bytes bigint",
    )


def build_golden_record(spark: SparkSession, sources: list[tuple[str, DataFrame]], key: str | None,
                        out: str) -> dict:
    """Merge ``sources`` into a golden record, write it and its report under ``out``."""
    g = merge.golden_record(sources, key)
    g.df.write.mode("overwrite").parquet(f"{out}/golden_record")
    g.df = g.df.sparkSession.read.parquet(f"{out}/golden_record")
    report = merge.merge_report(g)
    write_json_document(spark, {**report, "steps": [s.__dict__ for s in g.steps]}, f"{out}/merge_report.json")
    return report


def golden_record_job(spark, folder):
    """Golden record of applications, prior loans and bureau records; returns its merge report."""
    r = build_golden_record(spark, _sources(spark, folder), KEY, job_folder(spark, "golden_record"))
    keys = ["total_rows", "total_columns", "sources", "joins", "duplicate_key_conflicts", "value_conflicts",
            "features_created", "completeness_pct", "duplicate_rows"]
    return spark.createDataFrame(
        [tuple(r[k] for k in keys)],
        "total_rows bigint, total_columns int, sources int, joins int, duplicate_key_conflicts bigint, "
        "value_conflicts bigint, features_created int, completeness_pct double, duplicate_rows bigint",
    )
