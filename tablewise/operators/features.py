"""Derived features: credit ratios, sentinel removal and per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import is_present, qcol, safe_ratio
from tablewise.functions.types import NUMERIC_KINDS, kind

# Credit ratio features: output name, numerator column, denominator column.
RATIOS = [
    ("income_credit_perc", "amt_income_total", "amt_credit"),
    ("income_per_person", "amt_income_total", "cnt_fam_members"),
    ("annuity_income_perc", "amt_annuity", "amt_income_total"),
    ("payment_rate", "amt_annuity", "amt_credit"),
    ("days_employed_perc", "days_employed", "days_birth"),
]

# Day-count columns where 365243 stands for "no date".
SENTINEL_COLUMNS = [
    "days_employed",
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
]
NO_DATE = 365243


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def ratio_features(df: DataFrame, ratios=RATIOS) -> tuple[DataFrame, list[str]]:
    """Append each ratio whose two inputs are both in ``df``.

    A zero divisor or a null input gives null, never infinity.  Output
    names follow the case of the input columns.
    """
    names = _lookup(df)
    added, exprs = [], []
    for out, num, den in ratios:
        if num in names and den in names:
            out_name = out.upper() if names[num].isupper() else out
            exprs.append(safe_ratio(qcol(names[num]), qcol(names[den])).alias(out_name))
            added.append(out_name)
    return df.select("*", *exprs), added


def sentinel_to_null(df: DataFrame, columns=SENTINEL_COLUMNS, sentinel: int = NO_DATE) -> DataFrame:
    """The 'no date' sentinel becomes null in the day-count columns present."""
    names = _lookup(df)
    targets = {names[c] for c in columns if c in names}
    return df.select(*[
        (F.when(qcol(c) == F.lit(sentinel), F.lit(None).cast(df.schema[c].dataType)).otherwise(qcol(c)).alias(c)
         if c in targets else qcol(c))
        for c in df.columns
    ])


def aggregate_columns(df: DataFrame, key: str) -> list[str]:
    """Numeric non-key columns, skipping names that start with '_source_'."""
    return [f.name for f in df.schema.fields
            if kind(f.dataType) in NUMERIC_KINDS and f.name != key and not f.name.startswith("_source_")]


def key_aggregates(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key: ``{col}_mean``, ``_std`` (sample), ``_min``, ``_max``
    of every numeric non-key column as DOUBLE, a null result becoming 0.

    All four are algebraic, so the partial aggregate folds each task's rows
    per key before the shuffle; a key holding a third of the rows costs one
    row per task.
    """
    cols = aggregate_columns(df, key)
    aggs = []
    for c in cols:
        dt = df.schema[c].dataType
        x = F.when(is_present(qcol(c), dt), qcol(c).cast("double"))
        aggs += [
            F.coalesce(F.avg(x), F.lit(0.0)).alias(f"{c}_mean"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"{c}_std"),
            F.coalesce(F.min(x), F.lit(0.0)).alias(f"{c}_min"),
            F.coalesce(F.max(x), F.lit(0.0)).alias(f"{c}_max"),
        ]
    return df.where(qcol(key).isNotNull()).groupBy(qcol(key).alias(key)).agg(*aggs) if aggs else \
        df.where(qcol(key).isNotNull()).select(qcol(key).alias(key)).distinct()


def attach_key_aggregates(df: DataFrame, key: str, aggregates: DataFrame | None = None) -> DataFrame:
    """Every input row followed by its key's aggregates (null for a null key).

    A left equi-join: adaptive execution splits a skewed key's rows on the
    left side across tasks, which a per-key window could not.
    """
    aggregates = aggregates if aggregates is not None else key_aggregates(df, key)
    agg_cols = [c for c in aggregates.columns if c != key]
    right = aggregates.select(qcol(key).alias("__k"), *[qcol(c) for c in agg_cols])
    return df.join(right, qcol(key) == F.col("__k"), "left").select(
        *[qcol(c) for c in df.columns], *[qcol(c) for c in agg_cols]
    )
