"""Quality score: penalties, context rules, policies and grades.

The score starts at 100 and loses points for repeated rows, constant
columns, missing values, outliers and broken plausibility rules.  All
weights, caps and grade cut-offs come from a :class:`Policy`; the default
policy holds the engine's standard weights.  A table's profile does not
depend on the policy, so one profile can be scored under many policies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.expressions import qcol
from tablewise.operators.profile import TableProfile


@dataclass(frozen=True)
class Policy:
    """Weights, caps, context penalties (None turns a rule off) and grades."""

    policy_id: int = 1
    policy_name: str = "default"
    duplicate_scale: float = 0.1
    duplicate_cap: float = 3.0
    constant_per_column: float = 1.0
    constant_cap: float = 5.0
    missing_scale: float = 0.05
    missing_cap: float = 5.0
    outlier_scale: float = 0.05
    outlier_cap: float = 3.0
    birth_nonnegative_penalty: float | None = 1.0
    max_age_years: float | None = 120.0
    age_penalty: float | None = 1.0
    employed_positive_penalty: float | None = 1.0
    income_max: float | None = 1e8
    income_penalty: float | None = 2.0
    target_nonbinary_penalty: float | None = 2.0
    flag_nonbinary_penalty: float | None = 1.0
    grade_a: float = 85.0
    grade_b: float = 70.0
    grade_c: float = 55.0
    grade_d: float = 40.0

    @classmethod
    def from_row(cls, row: dict) -> "Policy":
        values = {}
        for f in fields(cls):
            if f.name in row:
                v = row[f.name]
                if isinstance(v, float) and v != v:
                    v = None
                values[f.name] = v
        return cls(**values)

    def grade(self, raw: float) -> str:
        if raw >= self.grade_a:
            return "A"
        if raw >= self.grade_b:
            return "B"
        if raw >= self.grade_c:
            return "C"
        if raw >= self.grade_d:
            return "D"
        return "F"

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_POLICY = Policy()


def load_policies(policies: DataFrame) -> list[Policy]:
    """Read a policy table (a handful of rows) into Policy objects, by id."""
    rows = policies.orderBy("policy_id").collect()
    return [Policy.from_row(r.asDict()) for r in rows]


def _find(df_columns: list[str], lower_name: str) -> str | None:
    for c in df_columns:
        if c.lower() == lower_name:
            return c
    return None


# ---------------------------------------------------------------------------
# Context rules
# ---------------------------------------------------------------------------


def range_rules(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> list[tuple[str, str, Column, float]]:
    """Name, column, condition of a violation and weight of every applicable
    plausibility rule.  Rules on absent columns are skipped and rules whose
    weight is None are off."""
    birth = _find(df.columns, "days_birth")
    employed = _find(df.columns, "days_employed")
    income = _find(df.columns, "amt_income_total")
    rules = []
    if birth is not None:
        if policy.birth_nonnegative_penalty is not None:
            rules.append(("birth_positive", birth, qcol(birth) > 0, policy.birth_nonnegative_penalty))
        if policy.age_penalty is not None and policy.max_age_years is not None:
            rules.append(
                ("age_over_120" if policy.max_age_years == 120 else f"age_over_{policy.max_age_years:g}",
                 birth, qcol(birth) < -365 * policy.max_age_years, policy.age_penalty)
            )
    if employed is not None and policy.employed_positive_penalty is not None:
        rules.append(("employed_positive", employed, qcol(employed) > 0, policy.employed_positive_penalty))
    if income is not None and policy.income_penalty is not None and policy.income_max is not None:
        rules.append(("income_excessive", income, qcol(income) > policy.income_max, policy.income_penalty))
    return rules


def violations_by_policy(df: DataFrame, policies: list[Policy]) -> list[list[dict]]:
    """For each policy one dict per applicable plausibility rule: rule, column,
    violations, weight and penalty.  Nulls never violate.  One aggregate counts
    for all policies, each different condition once."""
    rules = [range_rules(df, policy) for policy in policies]
    conditions = {str(cond): cond for own in rules for _, _, cond, _ in own}
    if not conditions:
        return [[] for _ in policies]
    counts = dict(zip(conditions, df.agg(*[F.count_if(cond) for cond in conditions.values()]).first()))
    return [[
        {"rule": name, "column_name": col, "violations": int(counts[str(cond)] or 0), "weight": float(w),
         "penalty": float(w) if counts[str(cond)] else 0.0}
        for name, col, cond, w in own] for own in rules]


def range_rule_violations(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> list[dict]:
    """The plausibility rules of one policy."""
    return violations_by_policy(df, [policy])[0]


def is_binary_column(name: str) -> bool:
    """Whether a column should hold two values at most."""
    return name.lower() == "target" or name.lower().startswith("flag_")


def binary_rule_checks(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> list[dict]:
    """Target and flag_* columns holding more than two distinct values."""
    out = []
    for c in profile.basic_columns:
        if not is_binary_column(c["column_name"]):
            continue
        target = c["column_name"].lower() == "target"
        weight = policy.target_nonbinary_penalty if target else policy.flag_nonbinary_penalty
        if weight is None:
            continue
        u = c["distinct_count"]
        out.append({"column_name": c["column_name"], "distinct_count": u,
                    "penalty": float(weight) if u > 2 else 0.0})
    return out


# ---------------------------------------------------------------------------
# Penalties and score
# ---------------------------------------------------------------------------


def duplicate_penalty(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> dict:
    dup, n = profile.duplicate_rows, profile.row_count
    pct = 100.0 * dup / n if n else 0.0
    return {"duplicate_rows": dup, "duplicate_pct": pct,
            "penalty": min(policy.duplicate_scale * pct, policy.duplicate_cap)}


def constant_penalty(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> dict:
    k = len(profile.constant_columns)
    return {"constant_columns": k, "penalty": min(policy.constant_per_column * k, policy.constant_cap)}


def missing_penalty(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> dict:
    shares = [min(policy.missing_scale * c["missing_pct"], policy.missing_cap)
              for c in profile.counted_columns if c["missing_count"] > 0]
    return {"missing_columns": len(shares), "penalty": min(sum(shares), policy.missing_cap) if shares else 0.0}


def outlier_penalty(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> dict:
    n = profile.row_count
    shares = []
    for c in profile.columns:
        if c["iqr"] is not None and c["iqr"] > 0:
            shares.append(min(policy.outlier_scale * 100.0 * c["iqr_outliers"] / n, policy.outlier_cap))
    return {"scored_columns": len(shares), "penalty": min(sum(shares), policy.outlier_cap) if shares else 0.0}


def context_penalty(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> float:
    ranges = range_rule_violations(profile.df, policy)
    binaries = binary_rule_checks(profile, policy)
    return sum(r["penalty"] for r in ranges) + sum(b["penalty"] for b in binaries)


def run_together(*thunks):
    """Run independent Spark actions from driver threads, so their jobs
    share the cluster instead of queueing; returns their results in order."""
    if len(thunks) == 1:
        return [thunks[0]()]
    with ThreadPoolExecutor(max_workers=len(thunks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in thunks]]


def score_table(profile: TableProfile, policy: Policy = DEFAULT_POLICY) -> dict:
    """All penalties, the unrounded score, the rounded score and the grade."""
    return score_by_policy(profile, [policy])[0]


def score_by_policy(profile: TableProfile, policies: list[Policy]) -> list[dict]:
    """The same under each policy, from one set of jobs.

    The column statistics, the duplicate count and the plausibility rules
    are independent jobs and run at the same time.
    """
    _, _, ranges = run_together(lambda: profile.columns, lambda: profile.duplicate_rows,
                                lambda: violations_by_policy(profile.df, policies))
    return [_score(profile, policy, own) for policy, own in zip(policies, ranges)]


def _score(profile: TableProfile, policy: Policy, ranges: list[dict]) -> dict:
    parts = {
        "duplicate_penalty": duplicate_penalty(profile, policy)["penalty"],
        "constant_penalty": constant_penalty(profile, policy)["penalty"],
        "missing_penalty": missing_penalty(profile, policy)["penalty"],
        "outlier_penalty": outlier_penalty(profile, policy)["penalty"],
        "context_penalty": sum(r["penalty"] for r in ranges)
        + sum(b["penalty"] for b in binary_rule_checks(profile, policy)),
    }
    total = sum(parts.values())
    raw = max(0.0, min(100.0, 100.0 - total))
    return {**parts, "total_penalty": total, "raw_score": raw,
            "quality_score": round(raw, 1), "grade": policy.grade(raw)}


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("duplicate_penalty", T.DoubleType()),
        T.StructField("constant_penalty", T.DoubleType()),
        T.StructField("missing_penalty", T.DoubleType()),
        T.StructField("outlier_penalty", T.DoubleType()),
        T.StructField("context_penalty", T.DoubleType()),
        T.StructField("quality_score", T.DoubleType()),
        T.StructField("grade", T.StringType()),
    ]
)


def quality_score(df: DataFrame, policy: Policy = DEFAULT_POLICY, profile: TableProfile | None = None) -> DataFrame:
    """One row: the five penalties, the score rounded to one place and the grade."""
    profile = profile or TableProfile(df)
    s = score_table(profile, policy)
    return df.sparkSession.createDataFrame(
        [tuple(float(s[f]) if f != "grade" else s[f] for f in SCORE_SCHEMA.fieldNames())], SCORE_SCHEMA
    )


def policy_scores(df: DataFrame, policies: DataFrame, profile: TableProfile | None = None) -> DataFrame:
    """One row per stored policy: id, name, total penalty, score and grade,
    all from a single profile of the table."""
    profile = profile or TableProfile(df)
    rows, loaded = [], load_policies(policies)
    for p, s in zip(loaded, score_by_policy(profile, loaded)):
        rows.append((int(p.policy_id), p.policy_name, float(s["total_penalty"]), float(s["quality_score"]), s["grade"]))
    return df.sparkSession.createDataFrame(
        rows, "policy_id bigint, policy_name string, total_penalty double, quality_score double, grade string"
    )


def _grade_expr(raw, policy: Policy):
    return (F.when(raw >= policy.grade_a, "A").when(raw >= policy.grade_b, "B")
            .when(raw >= policy.grade_c, "C").when(raw >= policy.grade_d, "D").otherwise("F"))


def score_frame(stats: DataFrame, duplicates: DataFrame, violations: DataFrame,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scores of many datasets at once, as Spark expressions grouped by ``ds``.

    ``stats``: one row per (ds, column) with ``name, numeric, rows, missing,
    distinct, iqr, outliers``; ``duplicates``: ``ds, duplicate_rows``;
    ``violations``: ``ds, birth_positive, age_over, employed_positive,
    income_excessive`` counts.  Same rules as :func:`score_table`.
    """
    n = F.col("rows").cast("double")
    lname = F.lower(F.col("name"))
    miss_share = F.when(F.col("missing") > 0, F.least(F.lit(policy.missing_scale) * 100.0 * F.col("missing") / n,
                                                      F.lit(policy.missing_cap)))
    out_share = F.when(F.col("numeric") & (F.col("iqr") > 0),
                       F.least(F.lit(policy.outlier_scale) * 100.0 * F.col("outliers") / n, F.lit(policy.outlier_cap)))
    tw = policy.target_nonbinary_penalty
    fw = policy.flag_nonbinary_penalty
    binary = F.lit(0.0)
    if tw is not None:
        binary = binary + F.when((lname == "target") & (F.col("distinct") > 2), F.lit(float(tw))).otherwise(0.0)
    if fw is not None:
        binary = binary + F.when(lname.startswith("flag_") & (F.col("distinct") > 2), F.lit(float(fw))).otherwise(0.0)
    per_ds = stats.groupBy("ds").agg(
        F.max("rows").alias("rows"),
        F.count(F.lit(1)).alias("columns"),
        F.sum(F.when(F.col("distinct") <= 1, 1).otherwise(0)).alias("constant_columns"),
        F.coalesce(F.sum(miss_share), F.lit(0.0)).alias("miss_sum"),
        F.coalesce(F.sum(out_share), F.lit(0.0)).alias("out_sum"),
        F.sum(binary).alias("binary_penalty"),
    )
    rules = []
    for col, w in (("birth_positive", policy.birth_nonnegative_penalty), ("age_over", policy.age_penalty),
                   ("employed_positive", policy.employed_positive_penalty), ("income_excessive", policy.income_penalty)):
        if w is not None:
            rules.append(F.when(F.coalesce(F.col(col), F.lit(0)) > 0, F.lit(float(w))).otherwise(0.0))
    range_pen = sum(rules[1:], rules[0]) if rules else F.lit(0.0)
    joined = per_ds.join(duplicates, "ds", "left").join(violations, "ds", "left")
    dup_pct = F.coalesce(F.col("duplicate_rows"), F.lit(0)) * 100.0 / F.col("rows").cast("double")
    penalties = joined.select(
        "ds", "rows", "columns", F.coalesce(F.col("duplicate_rows"), F.lit(0)).alias("duplicate_rows"),
        F.least(F.lit(policy.duplicate_scale) * dup_pct, F.lit(policy.duplicate_cap)).alias("duplicate_penalty"),
        F.least(F.lit(policy.constant_per_column) * F.col("constant_columns"), F.lit(policy.constant_cap))
        .alias("constant_penalty"),
        F.least(F.col("miss_sum"), F.lit(policy.missing_cap)).alias("missing_penalty"),
        F.least(F.col("out_sum"), F.lit(policy.outlier_cap)).alias("outlier_penalty"),
        (F.col("binary_penalty") + range_pen).alias("context_penalty"),
    )
    total = (F.col("duplicate_penalty") + F.col("constant_penalty") + F.col("missing_penalty")
             + F.col("outlier_penalty") + F.col("context_penalty"))
    raw = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.lit(100.0) - total))
    return penalties.withColumn("raw_score", raw).select(
        "*", round_one_place(F.col("raw_score")).alias("quality_score"),
        _grade_expr(F.col("raw_score"), policy).alias("grade"))


def _round_series(raw: pd.Series) -> pd.Series:
    return raw.map(lambda v: None if pd.isna(v) else round(float(v), 1)).astype("float64")


def round_one_place(col):
    """Round to one place as Python does, half to even on the exact binary
    value (92.35 is stored just below 92.35 and becomes 92.3).  Spark's
    rounding works on the decimal text and would give 92.4.  One value per
    dataset, so the Python step is small."""
    return F.pandas_udf(_round_series, "double")(col)
