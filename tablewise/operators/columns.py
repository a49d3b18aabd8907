"""Per-column and table-level profile views.

Each function takes a DataFrame (and optionally an already computed
:class:`TableProfile`, so several views share one profile) and returns a
small DataFrame with one row per column or one row per table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import distinct_key, is_missing, is_present, qcol, value_text
from tablewise.functions.types import NUMERIC_KINDS, kind
from tablewise.operators.profile import TableProfile


def _profile(df: DataFrame, profile: TableProfile | None) -> TableProfile:
    return profile if profile is not None else TableProfile(df)


def _frame(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def table_overview(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    """Rows, columns, and counts of numeric, text and datetime columns."""
    p = _profile(df, profile)
    t = p.type_counts()
    return _frame(
        df,
        [(p.row_count, p.column_count, t["numeric_columns"], t["categorical_columns"], t["datetime_columns"])],
        "row_count bigint, column_count int, numeric_columns int, categorical_columns int, datetime_columns int",
    )


def missing_by_column(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    return _frame(
        df,
        [(c["column_name"], c["position"], c["missing_count"], float(c["missing_pct"])) for c in p.counted_columns],
        "column_name string, position int, missing_count bigint, missing_pct double",
    )


def table_completeness(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    cells = p.row_count * p.column_count
    pct = 100.0 * p.missing_cells / cells if cells else 0.0
    return _frame(df, [(p.missing_cells, pct, 100.0 - pct)],
                  "missing_cells bigint, missing_pct double, completeness_pct double")


def duplicate_rows(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    repeated, n = p.duplicate_rows, p.row_count  # the first gives the second
    return _frame(df, [(repeated, 100.0 * repeated / n if n else 0.0)],
                  "duplicate_rows bigint, duplicate_pct double")


def fully_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows missing (null or NaN) in every one of the given columns."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    cond = F.lit(True)
    for f in fields:
        cond = cond & is_missing(qcol(f.name), f.dataType)
    return df.agg(F.count_if(cond).cast("long").alias("fully_null_rows"))


def column_cardinality(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    return _frame(
        df,
        [(c["column_name"], c["position"], c["distinct_count"], float(c["distinct_ratio"])) for c in p.basic_columns],
        "column_name string, position int, distinct_count bigint, distinct_ratio double",
    )


def empty_columns(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    return _frame(df, [(c["column_name"], c["position"]) for c in p.counted_columns if c["non_null"] == 0],
                  "column_name string, position int")


def constant_columns(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    return _frame(
        df,
        [(c["column_name"], c["position"], c["distinct_count"]) for c in p.constant_columns],
        "column_name string, position int, distinct_count bigint",
    )


def candidate_id_columns(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    n = p.row_count
    return _frame(
        df,
        [(c["column_name"], c["position"]) for c in p.basic_columns if n > 0 and c["distinct_count"] == n],
        "column_name string, position int",
    )


def _few_valued(df: DataFrame, share: float) -> DataFrame:
    """``df`` without the columns that clearly have more distinct values than
    ``share`` of the rows, by sketches of fixed size.  A sketch is off by about
    5%; columns go only beyond three times the share."""
    fields = df.schema.fields
    values = [F.when(is_present(qcol(f.name), f.dataType), distinct_key(qcol(f.name), f.dataType) if kind(f.dataType) == "other"
                     else qcol(f.name)) for f in fields]
    n, *found = df.agg(F.count("*"), *map(F.approx_count_distinct, values)).first()
    return df.select(*[qcol(f.name) for f, distinct in zip(fields, found) if distinct <= 3 * share * n])


def low_variance_columns(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    """Columns with several distinct values, but fewer than 1% of the rows.
    Values are counted exactly, of no more columns than may qualify."""
    asked = df if profile is not None else _few_valued(df, 0.01)
    found = _profile(asked, profile).basic_columns if asked.columns else []
    return _frame(
        df,
        [(c["column_name"], c["distinct_count"], float(c["distinct_ratio"])) for c in found
         if c["distinct_count"] > 1 and c["distinct_ratio"] < 0.01],
        "column_name string, distinct_count bigint, distinct_ratio double",
    )


def is_id_like(c: dict) -> bool:
    return c["semantic_type"] in ("text", "categorical_candidate") and c["distinct_ratio"] > 0.95


def semantic_types(tables: dict[str, DataFrame], profiles: dict[str, TableProfile] | None = None) -> DataFrame:
    """One row per column of every named table with its semantic type."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        p = (profiles or {}).get(name) or TableProfile(df, name)
        rows += [(name, c["column_name"], c["semantic_type"]) for c in p.basic_columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, semantic_type string")


def id_like_columns(tables: dict[str, DataFrame], profiles: dict[str, TableProfile] | None = None) -> DataFrame:
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        p = (profiles or {}).get(name) or TableProfile(df, name)
        rows += [(name, c["column_name"], float(c["distinct_ratio"])) for c in p.basic_columns if is_id_like(c)]
    return spark.createDataFrame(rows, "table_name string, column_name string, distinct_ratio double")


def numeric_summary(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    """count, mean, std, min, quartiles, max of every semantic-numeric column."""
    p = _profile(df, profile)
    rows = [
        (c["column_name"], c["non_null"], c["mean"], c["std"], c["min"], c["q1"], c["median"], c["q3"], c["max"])
        for c in p.columns
        if c["semantic_type"] == "numeric" and c["non_null"] > 0
    ]
    return _frame(df, rows, "column_name string, count bigint, mean double, std double, min double, "
                            "q1 double, median double, q3 double, max double")


def quick_stats(df: DataFrame, profile: TableProfile | None = None, limit: int = 5) -> DataFrame:
    """min, max, mean, median and std of the first five numeric columns,
    rounded to four places; columns with no value are skipped, not replaced."""
    names = [f.name for f in df.schema.fields if kind(f.dataType) in NUMERIC_KINDS][:limit]
    p = _profile(df.select(*map(qcol, names)), profile)
    numeric = [c for c in p.columns if c["column_name"] in names] if names else []
    rows = []
    for c in numeric:
        if c["non_null"] == 0:
            continue
        std = c["std"] if c["std"] is not None else 0.0
        rows.append((c["column_name"], round(c["min"], 4), round(c["max"], 4), round(c["mean"], 4),
                     round(c["median"], 4), round(std, 4)))
    return _frame(df, rows, "column_name string, min double, max double, mean double, median double, std double")


def iqr_outlier_counts(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    cols = [c for c in p.columns if c["kind"] in NUMERIC_KINDS and c["non_null"] > 0]
    total = sum(c["iqr_outliers"] for c in cols)
    return _frame(
        df,
        [(c["column_name"], c["q1"], c["q3"], c["lower"], c["upper"], c["iqr_outliers"], total) for c in cols],
        "column_name string, q1 double, q3 double, lower double, upper double, outliers bigint, anomalies_total bigint",
    )


def zscore_outlier_counts(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    rows = [(c["column_name"], c["mean"], c["std"], c["zscore_outliers"]) for c in p.columns
            if c["kind"] in NUMERIC_KINDS and c["std"] is not None and c["std"] > 0]
    return _frame(df, rows, "column_name string, mean double, std double, outliers bigint")


def variation_coefficients(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    cvs = []
    for c in p.summary_columns:
        if c["kind"] not in NUMERIC_KINDS or c["std"] is None or not c["mean"]:
            continue
        cv = c["std"] / c["mean"]
        if math.isfinite(cv):
            cvs.append((c["column_name"], cv))
    high = bool(cvs) and max(v for _, v in cvs) > 2
    return _frame(df, [(n, v, high) for n, v in cvs], "column_name string, cv double, high_variance boolean")


def data_footprint(df: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    p = _profile(df, profile)
    total = sum(c["bytes"] for c in p.counted_columns)
    return _frame(df, [(c["column_name"], c["bytes"], total) for c in p.counted_columns],
                  "column_name string, bytes bigint, total_bytes bigint")


def _pair_moments(names: list[str], means: list[float]):
    """mapInPandas function: per partition, co-moment sums of every column
    pair over rows where both values are present, as one row per pair."""

    def run(batches):
        import numpy as np
        import pandas as pd

        k = len(names)
        mu = np.array(means, dtype=float)
        acc = None
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float) - mu
            m = ~np.isnan(x)
            x = np.where(m, x, 0.0)
            mf = m.astype(float)
            part = (mf.T @ mf, x.T @ mf, (x * x).T @ mf, x.T @ x)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        ia, ib = np.triu_indices(k, 1)
        yield pd.DataFrame({
            "a": ia.astype("int32"), "b": ib.astype("int32"), "n": n[ia, ib], "sx": sx[ia, ib],
            "sy": sx[ib, ia], "sxx": sxx[ia, ib], "syy": sxx[ib, ia], "sxy": sxy[ia, ib],
        })

    return run


def correlation_frame(df: DataFrame, means: dict[str, float] | None = None) -> DataFrame:
    """Pearson r of every numeric column pair over rows where both are present.

    Values are centred by their column means first, so the sums below do
    not cancel catastrophically.  Each task reduces its rows with NumPy to
    pair co-moments (counts, sums, sums of squares and cross products over
    rows where both values are present); one small grouped sum combines the
    tasks, so the work is one pass with a shuffle of at most W*(W-1)/2 rows
    per task.  NaN counts as missing.  Pairs with fewer than two rows or
    zero variance on a side give no row.
    """
    fields = [f for f in df.schema.fields if kind(f.dataType) in NUMERIC_KINDS]
    spark = df.sparkSession
    schema = "col_a string, col_b string, pos_a int, pos_b int, r double, n bigint"
    if len(fields) < 2:
        return spark.createDataFrame([], schema)
    positions = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    names = [f"c{i}" for i in range(len(fields))]
    clean = df.select(*[
        F.when(is_present(qcol(f.name), f.dataType), qcol(f.name).cast("double")).alias(names[i])
        for i, f in enumerate(fields)
    ])
    if means is None:
        row = clean.agg(*[F.avg(c).alias(c) for c in names]).collect()[0]
        mu = [row[c] or 0.0 for c in names]
    else:
        mu = [means.get(f.name) or 0.0 for f in fields]
    sums = clean.mapInPandas(
        _pair_moments(names, mu),
        "a int, b int, n double, sx double, sy double, sxx double, syy double, sxy double",
    ).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    out = []
    for r in sums.collect():
        n = r["n"]
        if n < 2:
            continue
        cxx = r["sxx"] - r["sx"] * r["sx"] / n
        cyy = r["syy"] - r["sy"] * r["sy"] / n
        cxy = r["sxy"] - r["sx"] * r["sy"] / n
        if cxx <= 1e-12 * max(r["sxx"], 1e-300) or cyy <= 1e-12 * max(r["syy"], 1e-300):
            continue
        value = max(-1.0, min(1.0, cxy / math.sqrt(cxx * cyy)))
        a, b = fields[r["a"]].name, fields[r["b"]].name
        out.append((a, b, positions[a], positions[b], value, int(round(n))))
    out.sort(key=lambda t: (t[2], t[3]))
    return spark.createDataFrame(out, schema)


def correlation_pairs(df: DataFrame) -> DataFrame:
    return correlation_frame(df).select("col_a", "col_b", "r", "n")


def target_balance(df: DataFrame) -> DataFrame:
    """Class shares of the first column whose name starts with 'target'."""
    target = next((f for f in df.schema.fields if f.name.lower().startswith("target")), None)
    schema = "column_name string, class string, count bigint, pct double"
    if target is None:
        return df.sparkSession.createDataFrame([], schema)
    c = qcol(target.name)
    present = df.where(is_present(c, target.dataType))
    counts = present.groupBy(value_text(c, target.dataType).alias("class")).agg(F.count(F.lit(1)).alias("count"))
    total = present.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(target.name).alias("column_name"),
        "class",
        F.col("count").cast("long").alias("count"),
        (F.lit(100.0) * F.col("count") / F.col("total")).alias("pct"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.02, accuracy: int = 1_000) -> DataFrame:
    """Sketch-based profile in a single pass with no shuffle of rows.

    Each column gets its exact non-null count and a HyperLogLog++ distinct
    estimate (relative standard deviation ``rsd``); integer and floating
    columns also get quartiles from a Greenwald-Khanna summary whose rank
    error is at most ``1/accuracy`` of the rows.  Only fixed-size sketches
    leave each task.
    """
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = qcol(f.name)
        pres = is_present(c, f.dataType)
        k = kind(f.dataType)
        key = F.when(pres, c)
        if k == "floating":
            key = F.when(pres, F.when(c == 0.0, F.lit(0.0)).otherwise(c))
        aggs.append(F.count(key).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(key, rsd).alias(f"d{i}"))
        if k in ("integer", "floating"):
            aggs.append(F.percentile_approx(key.cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).collect()[0]
    rows = []
    for i, f in enumerate(fields):
        q = row[f"q{i}"] if f"q{i}" in row.asDict() else None
        q = q or [None, None, None]
        rows.append((f.name, int(row[f"n{i}"]), int(row[f"d{i}"]), q[0], q[1], q[2]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, non_null bigint, approx_distinct bigint, approx_q1 double, "
              "approx_median double, approx_q3 double"
    )


def missing_and_bytes(df: DataFrame) -> dict:
    """Rows, missing cells and logical bytes of a table in one aggregate,
    without building a frequency table (for wide derived tables).

    Per column: non-null count (times the type width for fixed-width types),
    NaN count for floating columns, byte sum for strings and binaries.
    """
    from tablewise.functions.types import type_width

    fields = df.schema.fields
    if not fields:
        return {"rows": df.count(), "columns": 0, "missing_cells": 0, "bytes": 0}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if kind(f.dataType) == "floating":
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        if kind(f.dataType) in ("string", "binary"):
            aggs.append(F.sum(F.octet_length(c)).alias(f"b{i}"))
    r = df.agg(*aggs).collect()[0].asDict()
    rows = int(r["__rows"])
    missing = 0
    nbytes = 0
    for i, f in enumerate(fields):
        nn = int(r[f"n{i}"])
        missing += rows - nn + int(r.get(f"x{i}") or 0)
        if f"b{i}" in r:
            nbytes += int(r[f"b{i}"] or 0)
        else:
            nbytes += nn * (type_width(f.dataType) or 0)
    return {"rows": rows, "columns": len(fields), "missing_cells": missing, "bytes": nbytes}
