"""Check rows against rules and against other tables, and set failing rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import stored


def with_failed_rules(df: DataFrame, rules: dict[str, Column] | None = None,
                      references: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """``df`` with ``failed_rules``, the sorted names of the rules each row breaks.

    A rule is the condition that a failing row meets.  A reference names a key
    and the table that must hold it.  Only distinct keys are compared with that
    table; the rows then meet the few keys that are unknown, which needs no
    shuffle of the rows while these are small.  Nulls break no rule.
    """
    columns, conditions = df.columns, dict(rules or {})
    for i, (rule, (key, known)) in enumerate((references or {}).items()):
        keys = df.select(qcol(key).alias("_key")).where("_key IS NOT NULL").distinct()
        unknown = stored(keys.join(known.select(qcol(key).alias("_key")), "_key", "left_anti"))
        df = df.join(unknown.withColumnRenamed("_key", f"_unknown{i}"), qcol(key) == F.col(f"_unknown{i}"), "left")
        conditions[rule] = F.col(f"_unknown{i}").isNotNull()
    failed = F.array_compact(F.array(*[F.when(conditions[rule], F.lit(rule)) for rule in sorted(conditions)]))
    return df.select(*[qcol(c) for c in columns], failed.cast("array<string>").alias("failed_rules"))


def set_apart(checked: DataFrame, out: str) -> DataFrame:
    """Write rows without a failed rule to ``out/passed``, unchanged, and the
    others with their rules to ``out/quarantine``; returns the latter."""
    fails = F.size("failed_rules") > 0
    checked.where(~fails).drop("failed_rules").write.parquet(f"{out}/passed")
    checked.where(fails).write.parquet(f"{out}/quarantine")
    return checked.sparkSession.read.schema(checked.schema).parquet(f"{out}/quarantine")
