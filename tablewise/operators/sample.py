"""Previews, schema samples and reproducible profile samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.expressions import is_present, qcol, value_text
from tablewise.functions.types import kind, type_name


def nonfinite_to_null(df: DataFrame) -> DataFrame:
    """NaN, +Infinity and -Infinity become null in every floating column."""
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if kind(f.dataType) == "floating":
            bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
            out.append(F.when(bad, F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def preview_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order, non-finite values shown as null.

    Runs as a top-k (each task keeps n rows), never as a full sort.
    """
    return nonfinite_to_null(df.orderBy(*[qcol(c) for c in order_by]).limit(n))


def schema_samples(df: DataFrame, order_by: list[str], columns: int = 20, samples: int = 3) -> DataFrame:
    """Name, type and the first non-null values of the first ``columns`` columns.

    Values are unpivoted to (position, order key, text); a per-column
    row-number limit keeps only ``samples`` rows per column in every task
    before the shuffle.
    """
    fields = df.schema.fields[:columns]
    order_cols = [qcol(c) for c in order_by]
    entries = [
        F.struct(F.lit(i + 1).alias("pos"), F.when(is_present(qcol(f.name), f.dataType),
                                                    value_text(qcol(f.name), f.dataType)).alias("text"))
        for i, f in enumerate(fields)
    ]
    okeys = [F.col(f"o{i}") for i in range(len(order_cols))]
    long = df.select(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)], F.inline(F.array(*entries))).where(
        F.col("text").isNotNull()
    )
    w = Window.partitionBy("pos").orderBy(*okeys)
    firsts = (
        long.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= samples)
        .groupBy("pos")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "text"))).alias("s"))
        .select("pos", F.transform("s", lambda x: x["text"]).alias("samples"))
    )
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, type_name(f.dataType)) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string",
    )
    return meta.join(firsts, meta.position == firsts.pos, "left").select(
        "column_name", "position", "data_type",
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
    )


def profile_sample(df: DataFrame, size: int = 100_000, seed: int = 42, threshold: int = 500_000,
                   total: int | None = None) -> DataFrame:
    """Exactly ``size`` rows drawn without replacement when the table has more
    than ``threshold`` rows, else every row; same seed and input, same rows.

    Each row gets a pseudo-random rank from a seeded hash of its values.  A
    filter keeps a little more than the wanted share, so only about
    ``size`` rows reach the final ordered limit; identical rows are
    interchangeable, so ties are broken by the values themselves.
    """
    n = total if total is not None else df.count()
    cols = [qcol(c) for c in df.columns]
    if n <= threshold:
        return df.withColumn("sample_size", F.lit(n).cast("long"))
    u = (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    ranked = df.withColumn("_u", u)
    share = min(1.0, 1.1 * size / n + 1e-6)
    candidates = ranked.where(F.col("_u") < share)
    if candidates.count() < size:
        candidates = ranked
    picked = candidates.orderBy("_u", *cols).limit(size).drop("_u")
    return picked.withColumn("sample_size", F.lit(size).cast("long"))
