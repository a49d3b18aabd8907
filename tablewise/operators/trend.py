"""Quality figures of a table's months, each scored as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol, row_digest
from tablewise.functions.storage import stored
from tablewise.operators.profile import cells_of, column_specs, dataset_columns, first_moments, frequency_table
from tablewise.operators.score import DEFAULT_POLICY, Policy, range_rules, score_frame


def monthly_quality(df: DataFrame, time: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, row_count, missing_pct, duplicate_rows, anomalies,
    quality_score`` (unrounded) and ``grade`` of every month of ``time``.

    All months share one frequency table, so the table is read as often for
    many months as for one.  Rows without a time belong to no month.
    """
    month = F.trunc(F.to_date(qcol(time)), "month").cast("string")
    df, specs = df.where(qcol(time).isNotNull()), column_specs(df)
    freq = stored(frequency_table(cells_of(df, month, specs)))
    names = df.sparkSession.createDataFrame([(s.position, s.name, s.numeric) for s in specs],
                                            "pos int, name string, numeric boolean")
    most = first_moments(freq).agg(F.max("distinct")).first()[0] or 0
    columns = stored(dataset_columns(freq, names, most))

    groups = df.groupBy(month.alias("ds"), *row_digest(df.columns)).agg(F.count("*").alias("_n"))
    repeats = groups.groupBy("ds").agg(F.sum(F.col("_n") - 1).alias("duplicate_rows"))
    broken = {"age_over" if rule.startswith("age_over") else rule: bad for rule, _, bad, _ in range_rules(df, policy)}
    violations = df.groupBy(month.alias("ds")).agg(*[
        F.count_if(broken.get(rule, F.lit(False))).alias(rule)
        for rule in ("birth_positive", "age_over", "employed_positive", "income_excessive")])

    cells = columns.groupBy("ds").agg(F.sum("missing").alias("missing"),
                                      F.coalesce(F.sum(F.when(F.col("numeric"), F.col("outliers"))), F.lit(0)).alias("anomalies"))
    return score_frame(columns, repeats, violations, policy).join(cells, "ds").select(
        F.to_date("ds").alias("month"), F.col("rows").cast("bigint").alias("row_count"),
        (100.0 * F.col("missing") / (F.col("rows") * F.col("columns"))).alias("missing_pct"),
        F.col("duplicate_rows").cast("bigint"), F.col("anomalies").cast("bigint"),
        F.col("raw_score").alias("quality_score"), "grade")
