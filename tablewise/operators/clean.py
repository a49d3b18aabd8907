"""Cleaning steps: fit statistics with one profile, apply one projection.

Every step takes a DataFrame, fits what it needs from a
:class:`TableProfile` of that DataFrame, and returns a :class:`Step` with
the transformed DataFrame (lazy), the log entries it produced and per
column details.  Present values are never changed by imputation; capping
and scaling touch only flagged numeric columns.

:func:`clean_table` chains the steps in the order drop constants, tiered
imputation, outlier capping, deduplication, robust scaling, then type
narrowing and categorical marking, refitting each step on the table as it
stands.  The deduplicated table is written to the shared folder, so later
fits do not replay the whole lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import stored
from tablewise.functions.types import NUMERIC_KINDS, kind, type_name
from tablewise.operators.dictionary import number_rows
from tablewise.operators.profile import TableProfile

SPARED_FROM_SCALING = {"target", "label", "y", "id", "sk_id_curr", "sk_id_prev"}

LOG_SCHEMA = "seq int, action string, column_name string, amount bigint"


@dataclass
class Step:
    df: DataFrame
    log: list[dict] = field(default_factory=list)
    details: list[dict] = field(default_factory=list)


def _entry(action: str, column: str | None, amount: int | None, position: int = 0, **extra) -> dict:
    return {"action": action, "column_name": column, "amount": amount, "position": position, **extra}


def _replace(df: DataFrame, replacements: dict[str, object]) -> DataFrame:
    """Select every column, swapping in the given expressions by name."""
    return df.select(*[(replacements[c].alias(c) if c in replacements else qcol(c)) for c in df.columns])


def _profile(df: DataFrame, profile: TableProfile | None) -> TableProfile:
    return profile if profile is not None else TableProfile(df)


# ---------------------------------------------------------------------------
# Column drops
# ---------------------------------------------------------------------------


def drop_constant_columns(df: DataFrame, profile: TableProfile | None = None) -> Step:
    """Drop columns with at most one distinct non-missing value."""
    p = _profile(df, profile)
    const = p.constant_columns
    log = [_entry("drop_constant", c["column_name"], c["distinct_count"], c["position"]) for c in const]
    return Step(df.drop(*[c["column_name"] for c in const]), log, const)


def drop_sparse_columns(df: DataFrame, profile: TableProfile | None = None, threshold: float = 50.0) -> Step:
    """Drop columns more than ``threshold`` percent missing."""
    p = _profile(df, profile)
    sparse = [c for c in p.counted_columns if c["missing_pct"] > threshold]
    log = [_entry("drop_sparse", c["column_name"], c["missing_count"], c["position"],
                  missing_pct=c["missing_pct"]) for c in sparse]
    return Step(df.drop(*[c["column_name"] for c in sparse]), log, sparse)


# ---------------------------------------------------------------------------
# Imputation
# ---------------------------------------------------------------------------


def _fill_numeric(c: dict, value: float):
    col = qcol(c["column_name"])
    dtype = T.DoubleType() if c["kind"] != "floating" else None
    target = col.cast("double") if dtype is not None else col
    missing = col.isNull() | (F.isnan(col) if c["kind"] == "floating" else F.lit(False))
    return F.when(missing, F.lit(float(value))).otherwise(target)


def _modes(p: TableProfile, columns: list[dict]) -> dict[int, str]:
    """Most frequent non-null value per column (smallest value on ties)."""
    if not columns:
        return {}
    rows = p.top_values([c["position"] for c in columns], 1).collect()
    return {r["pos"]: r["value"] for r in rows}


def _fill_mode(df: DataFrame, c: dict, value: str | None):
    col = qcol(c["column_name"])
    dtype = df.schema[c["column_name"]].dataType
    fill = F.lit("Unknown") if value is None else F.lit(value)
    return F.when(col.isNull(), fill.cast(dtype)).otherwise(col)


def _impute(df: DataFrame, p: TableProfile, plan: dict[str, str]) -> Step:
    """Apply a column -> method plan ('median', 'mean', 'mode', 'drop')."""
    by_name = {c["column_name"]: c for c in p.columns if c["column_name"] in plan} if any(
        m == "median" for m in plan.values()) else {c["column_name"]: c for c in p.counted_columns if c["column_name"] in plan}
    mode_cols = [by_name[n] for n, m in plan.items() if m == "mode"]
    modes = _modes(p, mode_cols)
    repl, drops, log, details = {}, [], [], []
    for name, method in plan.items():
        c = by_name[name]
        if method == "drop":
            drops.append(name)
            log.append(_entry("drop_sparse", name, c["missing_count"], c["position"], missing_pct=c["missing_pct"]))
            continue
        if method == "median":
            value = c["median"]
            repl[name] = _fill_numeric(c, value)
        elif method == "mean":
            value = c["mean"]
            repl[name] = _fill_numeric(c, value)
        else:
            value = modes.get(c["position"])
            if value is None and c["kind"] not in ("string",):
                continue
            repl[name] = _fill_mode(df, c, value)
        log.append(_entry(f"fill_{method}", name, c["missing_count"], c["position"], value=value))
        details.append({"column_name": name, "method": method, "filled": c["missing_count"], "value": value})
    log.sort(key=lambda e: e["position"])
    out = _replace(df, repl).drop(*drops)
    return Step(out, log, details)


def _tier(c: dict) -> str | None:
    m = c["missing_pct"]
    if c["missing_count"] == 0:
        return None
    if m > 50:
        return "drop"
    if c["kind"] in NUMERIC_KINDS:
        return "median" if m > 10 else "mean"
    if c["kind"] in ("binary", "other"):
        return None
    return "mode"


def impute_tiered(df: DataFrame, profile: TableProfile | None = None) -> Step:
    """Per column by missing share m: drop when m > 50; numeric columns get
    the median when 10 < m <= 50 and the mean when m <= 10; other columns
    the mode.  All statistics come from one profile of the input."""
    p = _profile(df, profile)
    plan = {c["column_name"]: t for c in p.counted_columns if (t := _tier(c)) is not None}
    return _impute(df, p, plan)


def impute_median(df: DataFrame, profile: TableProfile | None = None) -> Step:
    p = _profile(df, profile)
    plan = {c["column_name"]: "median" for c in p.counted_columns
            if c["kind"] in NUMERIC_KINDS and 10 < c["missing_pct"] <= 50}
    return _impute(df, p, plan)


def impute_mean(df: DataFrame, profile: TableProfile | None = None) -> Step:
    p = _profile(df, profile)
    plan = {c["column_name"]: "mean" for c in p.counted_columns
            if c["kind"] in NUMERIC_KINDS and 0 < c["missing_pct"] <= 10}
    return _impute(df, p, plan)


def impute_mode(df: DataFrame, profile: TableProfile | None = None) -> Step:
    p = _profile(df, profile)
    plan = {c["column_name"]: "mode" for c in p.counted_columns
            if c["kind"] not in NUMERIC_KINDS and c["kind"] not in ("binary", "other") and 0 < c["missing_pct"] <= 50}
    return _impute(df, p, plan)


# ---------------------------------------------------------------------------
# Outliers, duplicates, scaling
# ---------------------------------------------------------------------------


def outlier_flagged(p: TableProfile) -> list[dict]:
    return [c for c in p.columns if c["semantic_type"] == "numeric" and (c["iqr_outliers"] or 0) > 0]


def cap_outliers(df: DataFrame, profile: TableProfile | None = None, exclude: tuple[str, ...] = ()) -> Step:
    """Clip flagged columns to their interquartile fences; nulls stay null.

    Integer columns whose fences are fractional become DOUBLE.
    """
    p = _profile(df, profile)
    flagged = [c for c in outlier_flagged(p) if c["column_name"] not in exclude]
    repl, log, details = {}, [], []
    for c in flagged:
        col = qcol(c["column_name"])
        lo, hi = c["lower"], c["upper"]
        integral = c["kind"] == "integer" and float(lo).is_integer() and float(hi).is_integer()
        base = col if integral or c["kind"] != "integer" else col.cast("double")
        lit_lo = F.lit(lo).cast(df.schema[c["column_name"]].dataType) if integral else F.lit(lo)
        lit_hi = F.lit(hi).cast(df.schema[c["column_name"]].dataType) if integral else F.lit(hi)
        repl[c["column_name"]] = F.when(col < F.lit(lo), lit_lo).when(col > F.lit(hi), lit_hi).otherwise(base)
        changed = int(c["iqr_outliers"])
        details.append({"column_name": c["column_name"], "lower": lo, "upper": hi, "changed": changed})
        if changed > 0:
            log.append(_entry("cap", c["column_name"], changed, c["position"]))
    return Step(_replace(df, repl), log, details)


def drop_duplicate_rows(df: DataFrame, profile: TableProfile | None = None) -> Step:
    """Keep one row of each group of identical rows (nulls equal)."""
    p = _profile(df, profile)
    removed = p.duplicate_rows
    return Step(df.dropDuplicates(), [_entry("drop_duplicates", None, removed, 0)], [{"removed": removed}])


def robust_scale(df: DataFrame, profile: TableProfile | None = None,
                 spared: set[str] = SPARED_FROM_SCALING) -> Step:
    """(x - median) / IQR for outlier-flagged numeric columns (IQR 0 divides
    by 1), sparing id and target columns by name, case-insensitively."""
    p = _profile(df, profile)
    chosen = [c for c in outlier_flagged(p) if c["column_name"].lower() not in spared]
    repl, log, details = {}, [], []
    for c in chosen:
        iqr = c["q3"] - c["q1"]
        divisor = iqr if iqr != 0 else 1.0
        repl[c["column_name"]] = (qcol(c["column_name"]).cast("double") - F.lit(c["median"])) / F.lit(divisor)
        details.append({"column_name": c["column_name"], "median": c["median"], "iqr": iqr, "divisor": divisor})
        log.append(_entry("scale", c["column_name"], c["non_null"], c["position"]))
    return Step(_replace(df, repl), log, details)


# ---------------------------------------------------------------------------
# Type narrowing and categories
# ---------------------------------------------------------------------------

SIGNED = [("TINYINT", "tinyint", -128, 127), ("SMALLINT", "smallint", -32768, 32767),
          ("INT", "int", -2147483648, 2147483647), ("BIGINT", "bigint", -(2 ** 63), 2 ** 63 - 1)]


def unsigned_aware_width(lo: int, hi: int) -> str:
    """Width the unsigned-aware rule picks: unsigned when min >= 0, else the
    first signed width whose limits strictly enclose the range."""
    if lo >= 0:
        if hi < 255:
            return "uint8"
        if hi < 65535:
            return "uint16"
        if hi < 4294967295:
            return "uint32"
    if -128 < lo and hi < 127:
        return "int8"
    if -32768 < lo and hi < 32767:
        return "int16"
    if -2147483648 < lo and hi < 2147483647:
        return "int32"
    return "int64"


def smallest_signed(lo: int, hi: int) -> tuple[str, str]:
    for name, spark_name, mn, mx in SIGNED:
        if mn <= lo and hi <= mx:
            return name, spark_name
    return "BIGINT", "bigint"


def narrow_integers(df: DataFrame) -> Step:
    """Cast each integer column to the smallest type holding its range."""
    ints = [f for f in df.schema.fields if kind(f.dataType) == "integer"]
    if not ints:
        return Step(df)
    row = df.agg(*[F.min(qcol(f.name)).alias(f"lo{i}") for i, f in enumerate(ints)],
                 *[F.max(qcol(f.name)).alias(f"hi{i}") for i, f in enumerate(ints)]).collect()[0]
    positions = {n: i + 1 for i, n in enumerate(df.columns)}
    repl, log, details = {}, [], []
    for i, f in enumerate(ints):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        target, spark_type = smallest_signed(int(lo), int(hi))
        details.append({"column_name": f.name, "min": int(lo), "max": int(hi), "target_type": target,
                        "reference_type": unsigned_aware_width(int(lo), int(hi))})
        if target != type_name(f.dataType):
            repl[f.name] = qcol(f.name).cast(spark_type)
            log.append(_entry("narrow", f.name, None, positions[f.name]))
    return Step(_replace(df, repl), log, details)


def narrow_floats(df: DataFrame, tolerance: float = 5e-4) -> Step:
    """Cast DOUBLE columns to FLOAT where every value survives within ``tolerance``."""
    doubles = [f for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return Step(df)
    errs = df.agg(*[
        F.coalesce(F.max(F.abs(qcol(f.name) - qcol(f.name).cast("float").cast("double"))), F.lit(0.0)).alias(f"e{i}")
        for i, f in enumerate(doubles)
    ]).collect()[0]
    positions = {n: i + 1 for i, n in enumerate(df.columns)}
    repl, log, details = {}, [], []
    for i, f in enumerate(doubles):
        err = errs[f"e{i}"]
        ok = err is not None and err == err and err <= tolerance
        details.append({"column_name": f.name, "max_abs_error": err, "narrowed": bool(ok)})
        if ok:
            repl[f.name] = qcol(f.name).cast("float")
            log.append(_entry("narrow", f.name, None, positions[f.name]))
    return Step(_replace(df, repl), log, details)


def category_codes(p: TableProfile, positions: list[int]) -> DataFrame:
    """``(pos, value, code)``: each column's distinct non-null values, numbered
    from 0 in ascending order."""
    values = p.freq.where(F.col("k").isNotNull() & F.col("pos").isin(positions))
    return number_rows(values.select("pos", F.col("k").alias("value")), ["value"], within="pos")


def encode_categories(df: DataFrame, profile: TableProfile | None = None, ratio: float = 0.5,
                      rows: int | None = None) -> Step:
    """Mark string columns with u/N < ratio as categorical in the column
    metadata; values are unchanged.  Details carry the distinct counts.
    ``rows`` overrides N when the profile was taken before rows were removed."""
    p = _profile(df, profile)
    n = rows if rows is not None else p.row_count
    out = df
    log, details = [], []
    for c in p.basic_columns:
        if c["kind"] != "string":
            continue
        cat = n > 0 and c["distinct_count"] / n < ratio
        details.append({"column_name": c["column_name"], "position": c["position"],
                        "distinct_count": c["distinct_count"], "categorical": cat})
        if cat:
            out = out.withMetadata(c["column_name"], {"categorical": True})
            log.append(_entry("categorical", c["column_name"], None, c["position"]))
    return Step(out, log, details)


# ---------------------------------------------------------------------------
# Pipelines
# ---------------------------------------------------------------------------


@dataclass
class CleaningResult:
    df: DataFrame
    log: list[dict]
    input_profile: TableProfile
    steps: dict[str, Step]

    def log_frame(self) -> DataFrame:
        rows = [(i + 1, e["action"], e["column_name"], e["amount"]) for i, e in enumerate(self.log)]
        return self.df.sparkSession.createDataFrame(rows, LOG_SCHEMA)


def _numeric_part(df: DataFrame) -> DataFrame:
    return df.select(*[qcol(f.name) for f in df.schema.fields if kind(f.dataType) in NUMERIC_KINDS])


def clean_table(df: DataFrame, profile: TableProfile | None = None) -> CleaningResult:
    """The six-step cleaner; statistics are refitted on the current table.

    Refits profile only what changed: capping and scaling need numeric
    columns only, and string cardinalities survive imputation (a column is
    filled with one of its own values) and deduplication (a removed row's
    values remain in its kept copy), so the input profile serves them.
    """
    p0 = _profile(df, profile)
    had_repeats = p0.duplicate_rows > 0
    steps: dict[str, Step] = {}
    p0.basic_columns  # later steps need the frequency table anyway
    s = drop_constant_columns(df, p0)
    steps["drop_constant"] = s
    cur = s.df
    # Dropping columns leaves the other columns' statistics unchanged.
    kept = set(cur.columns)
    s = impute_tiered(cur, _SubProfile(p0, kept))
    steps["impute"] = s
    cur = s.df
    p1 = TableProfile(_numeric_part(cur))
    s = cap_outliers(cur, p1)
    steps["cap"] = s
    cur = s.df
    if had_repeats:
        cur = stored(cur.dropDuplicates())
        rows = cur.count()
        # Capping merges values, so count what deduplication removed now.
        removed = p0.row_count - rows
        steps["dedupe"] = Step(cur, [_entry("drop_duplicates", None, removed, 0)], [{"removed": removed}])
    else:
        cur = stored(cur)
        rows = p0.row_count
    p2 = TableProfile(_numeric_part(cur))
    s = robust_scale(cur, p2)
    steps["scale"] = s
    cur = s.df
    s = narrow_integers(cur)
    steps["narrow_integers"] = s
    cur = s.df
    s = narrow_floats(cur)
    steps["narrow_floats"] = s
    cur = s.df
    s = encode_categories(cur, _SubProfile(p0, set(cur.columns)), rows=rows)
    steps["categories"] = s
    cur = s.df
    log = [e for st in steps.values() for e in st.log]
    p1.release()
    p2.release()
    return CleaningResult(cur, log, p0, steps)


class _SubProfile:
    """A profile restricted to some columns of an already profiled table."""

    def __init__(self, parent: TableProfile, keep: set[str]):
        self._parent = parent
        self._keep = keep

    def __getattr__(self, name):
        return getattr(self._parent, name)

    @property
    def basic_columns(self):
        return [c for c in self._parent.basic_columns if c["column_name"] in self._keep]

    @property
    def counted_columns(self):
        return [c for c in self._parent.counted_columns if c["column_name"] in self._keep]

    @property
    def columns(self):
        return [c for c in self._parent.columns if c["column_name"] in self._keep]


def clean_basic(df: DataFrame) -> DataFrame:
    """Fallback cleaner: distinct rows, then every numeric column's gaps
    filled with its median in the deduplicated table."""
    distinct = stored(df.dropDuplicates())
    p = TableProfile(distinct)
    repl = {}
    for c in p.columns:
        if c["kind"] in NUMERIC_KINDS and c["missing_count"] > 0 and c["median"] is not None:
            repl[c["column_name"]] = _fill_numeric(c, c["median"])
    return _replace(distinct, repl)
