"""Exact column profiles computed from one frequency table.

Every table is first reduced to a *frequency table*: one row per
(dataset, column position, distinct value) with its multiplicity.  It is
built by a single exploding aggregate whose partial (map-side) phase folds
repeated values before the shuffle, so a value that fills a third of a
column costs one row per task, not a third of the shuffle.

All column statistics are then derived from the frequency table, never from
the raw rows again:

* missing, non-null and distinct counts, min, max, mean and two-pass
  standard deviation (one grouped aggregate);
* exact linearly interpolated quartiles (positions ``p*(n-1)``): one
  weighted percentile aggregate while a column has at most ``BUCKET_VALUES``
  distinct values, else ranks found inside value buckets, so no task holds
  more than one bucket of a column (see :func:`exact_quantiles`);
* interquartile and z-score outlier counts (one join with the fences);
* top values per column (a window whose row limit Spark pushes below the
  shuffle).

Whole-row measures (duplicate rows, correlations) need the rows themselves
and take one more pass each.

Only per-column results (one row per column) ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.expressions import (
    distinct_key,
    is_missing,
    normalized_double,
    plain_number_text,
    qcol,
    row_digest,
)
from tablewise.functions.types import NUMERIC_KINDS, base_semantic_type, kind, type_name, type_width

QUARTILES = (0.25, 0.5, 0.75)

# Distinct values per quantile bucket.  Columns with fewer distinct values
# get their quartiles from one weighted percentile aggregate; larger ones are
# cut into at most MAX_BUCKETS buckets at approximate quantiles, each ranked
# by a sort-based window that spills to disk when a bucket is large.
BUCKET_VALUES = 1_000_000
MAX_BUCKETS = 1024


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    dtype: T.DataType

    @property
    def kind(self) -> str:
        return kind(self.dtype)

    @property
    def numeric(self) -> bool:
        return self.kind in NUMERIC_KINDS

    @property
    def type_name(self) -> str:
        return type_name(self.dtype)


def column_specs(df: DataFrame) -> list[ColumnSpec]:
    return [ColumnSpec(f.name, i + 1, f.dataType) for i, f in enumerate(df.schema.fields)]


# ---------------------------------------------------------------------------
# Frequency table and statistics over it (work for any number of datasets)
# ---------------------------------------------------------------------------


def cells_of(df: DataFrame, dataset: str | Column, columns: list[ColumnSpec] | None = None) -> DataFrame:
    """Explode a table into long cells ``(ds, pos, k, v, nb)``.

    ``dataset`` names the table, or is a column that says which data set each
    row belongs to.

    ``k`` is the distinct-value key (null when missing), ``v`` the numeric
    value of numeric columns and ``nb`` the byte length of binary values.
    Each column becomes one struct and ``unpivot`` turns the structs into
    rows (an Expand node, which stays in generated code).
    """
    columns = columns if columns is not None else column_specs(df)
    cells = []
    for c in columns:
        col = qcol(c.name)
        key = F.when(is_missing(col, c.dtype), F.lit(None).cast("string")).otherwise(
            distinct_key(col, c.dtype)
        )
        num = (
            F.when(is_missing(col, c.dtype), F.lit(None).cast("double")).otherwise(normalized_double(col))
            if c.numeric
            else F.lit(None).cast("double")
        )
        nbytes = F.octet_length(col).cast("long") if c.kind == "binary" else F.lit(None).cast("long")
        cells.append(F.struct(F.lit(c.position).alias("pos"), key.alias("k"), num.alias("v"),
                              nbytes.alias("nb")).alias(f"c{c.position}"))
    own = [dataset.alias("ds")] if isinstance(dataset, Column) else []
    long = df.select(*own, *cells).unpivot(["ds"] if own else [], [f"c{c.position}" for c in columns], "col", "cell")
    return long.select("ds" if own else F.lit(dataset).alias("ds"), "cell.pos", "cell.k", "cell.v", "cell.nb")


def frequency_table(cells: DataFrame) -> DataFrame:
    """``(ds, pos, k, v, cnt, nb)``: one row per distinct value (and one for missing)."""
    return cells.groupBy("ds", "pos", "k", "v").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("nb").alias("nb")
    )


def first_moments(freq: DataFrame) -> DataFrame:
    """Per (ds, pos): missing, non-null and distinct counts, min, max, mean
    and logical bytes, in one aggregate over the frequency table."""
    return freq.groupBy("ds", "pos").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("cnt")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("k").isNotNull(), F.col("cnt")).otherwise(0)).alias("non_null"),
        F.count("k").alias("distinct"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("cnt"))).alias("nv"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.sum(F.col("v") * F.col("cnt")).alias("vsum"),
        F.sum(F.octet_length("k") * F.col("cnt")).alias("str_bytes"),
        F.sum(F.col("nb") * F.col("cnt")).alias("bin_bytes"),
    ).withColumn("mean", F.try_divide(F.col("vsum"), F.col("nv").cast("double"))).drop("vsum")


def second_moments(freq: DataFrame, means: DataFrame, percentile_positions=None) -> DataFrame:
    """Per (ds, pos): sum of squared deviations from ``means`` (``ds, pos,
    mean``) and, for the columns in ``percentile_positions`` (all when None),
    exact quartiles from one weighted percentile aggregate."""
    vals = freq.where(F.col("v").isNotNull()).join(means.select("ds", "pos", "mean"), ["ds", "pos"])
    dev = F.sum(F.pow(F.col("v") - F.col("mean"), 2) * F.col("cnt")).alias("ss")
    v = F.col("v") if percentile_positions is None else F.when(F.col("pos").isin(percentile_positions), F.col("v"))
    return vals.groupBy("ds", "pos").agg(dev, F.percentile(v, list(QUARTILES), F.col("cnt")).alias("q")).select(
        "ds", "pos", "ss", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def _with_std(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "std", F.when(F.col("nv") >= 2, F.sqrt(F.try_divide(F.col("ss"), (F.col("nv") - 1).cast("double"))))
    ).drop("ss")


def column_statistics(freq: DataFrame, max_distinct: int = 0) -> DataFrame:
    """Per (ds, pos): missing, non-null and distinct counts, min, max, mean,
    two-pass sample std, exact quartiles ``q1, median, q3`` and logical bytes.

    When no column has more than ``BUCKET_VALUES`` distinct values, the
    deviation and the weighted exact percentiles come from one aggregate
    over the frequency table, whose per-group state is bounded by the
    distinct count.  Beyond that the quartiles take the bucketed path of
    :func:`exact_quantiles`, which never holds a whole column in one task.
    """
    first = first_moments(freq)
    if max_distinct > BUCKET_VALUES:
        second = freq.where(F.col("v").isNotNull()).join(first.select("ds", "pos", "mean"), ["ds", "pos"]) \
            .groupBy("ds", "pos").agg(F.sum(F.pow(F.col("v") - F.col("mean"), 2) * F.col("cnt")).alias("ss"))
        quart = exact_quantiles(freq, first, QUARTILES, max_distinct)
        second = second.join(quart, ["ds", "pos"], "left").select(
            "ds", "pos", "ss", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    else:
        second = second_moments(freq, first)
    return _with_std(first.join(second, ["ds", "pos"], "left"))


def exact_quantiles(
    freq: DataFrame,
    moments: DataFrame,
    probs: tuple[float, ...] = QUARTILES,
    max_distinct: int | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per (ds, pos) of numeric values.

    The value at position ``h = p*(n-1)`` is ``x[floor(h)] + frac*(x[floor(h)+1]
    - x[floor(h)])`` over the sorted values, as NumPy, pandas and DuckDB's
    ``quantile_cont`` compute it.

    Ranks are found without sorting a whole column in one task: values are
    cut into buckets at approximate quantiles of the distinct values, bucket
    totals give each bucket's starting rank, and only the few buckets that
    hold a wanted rank are ranked with a window.  With at most
    ``BUCKET_VALUES`` distinct values per column a single bucket suffices.

    Returns ``(ds, pos, q_<p>...)`` with one column per probability.
    """
    vals = freq.where(F.col("v").isNotNull()).select("ds", "pos", "v", "cnt")
    nbuckets = 1
    if max_distinct is not None and max_distinct > BUCKET_VALUES:
        nbuckets = min(MAX_BUCKETS, math.ceil(max_distinct / BUCKET_VALUES))
    if nbuckets > 1:
        cuts = [i / nbuckets for i in range(1, nbuckets)]
        bounds = vals.groupBy("ds", "pos").agg(
            F.percentile_approx("v", cuts, max(10_000, 20 * nbuckets)).alias("bounds")
        )
        vals = vals.join(bounds, ["ds", "pos"]).select(
            "ds",
            "pos",
            "v",
            "cnt",
            F.size(F.filter("bounds", lambda x: x < F.col("v"))).alias("b"),
        )
    else:
        vals = vals.withColumn("b", F.lit(0))

    bucket_stats = vals.groupBy("ds", "pos", "b").agg(F.sum("cnt").alias("bc"))
    by_bucket = Window.partitionBy("ds", "pos").orderBy("b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_stats = bucket_stats.withColumn("start", F.sum("bc").over(by_bucket) - F.col("bc"))

    n = moments.where(F.col("nv") > 0).select("ds", "pos", F.col("nv").alias("n"))
    targets = n.select(
        "ds",
        "pos",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(p).alias("p")) for i, p in enumerate(probs)])
        ).alias("q"),
    ).select(
        "ds",
        "pos",
        F.col("q.qi").alias("qi"),
        (F.col("q.p") * (F.col("n") - 1)).alias("h"),
        "n",
    )
    targets = targets.withColumn("r0", F.floor("h").cast("long")).withColumn(
        "r1", F.least(F.col("r0") + 1, F.col("n") - 1)
    )
    ranks = targets.select("ds", "pos", "qi", F.explode(F.array("r0", "r1")).alias("r")).distinct()
    wanted = ranks.join(bucket_stats, ["ds", "pos"]).where(
        (F.col("r") >= F.col("start")) & (F.col("r") < F.col("start") + F.col("bc"))
    ).select("ds", "pos", "qi", "r", "b", "start")

    in_bucket = Window.partitionBy("ds", "pos", "b").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        vals.join(wanted.select("ds", "pos", "b").distinct(), ["ds", "pos", "b"], "left_semi")
        .withColumn("cum", F.sum("cnt").over(in_bucket))
    )
    picked = (
        wanted.join(ranked, ["ds", "pos", "b"])
        .where(
            (F.col("r") >= F.col("start") + F.col("cum") - F.col("cnt"))
            & (F.col("r") < F.col("start") + F.col("cum"))
        )
        .select("ds", "pos", "qi", "r", "v")
    )
    at = (
        targets.alias("t")
        .join(picked.alias("a"), (F.col("t.ds") == F.col("a.ds")) & (F.col("t.pos") == F.col("a.pos"))
              & (F.col("t.qi") == F.col("a.qi")) & (F.col("a.r") == F.col("t.r0")))
        .join(picked.alias("c"), (F.col("t.ds") == F.col("c.ds")) & (F.col("t.pos") == F.col("c.pos"))
              & (F.col("t.qi") == F.col("c.qi")) & (F.col("c.r") == F.col("t.r1")))
        .select(
            F.col("t.ds").alias("ds"),
            F.col("t.pos").alias("pos"),
            F.col("t.qi").alias("qi"),
            (F.col("a.v") + (F.col("t.h") - F.col("t.r0")) * (F.col("c.v") - F.col("a.v"))).alias("q"),
        )
    )
    return at.groupBy("ds", "pos").pivot("qi", list(range(len(probs)))).agg(F.first("q")).select(
        "ds", "pos", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))]
    )


def outlier_counts(freq: DataFrame, fences: DataFrame) -> DataFrame:
    """Per (ds, pos): values strictly outside the fences, and |z| > 3 values.

    ``fences`` holds ``ds, pos, lower, upper, mean, std``.  The z-score count
    is null unless std > 0.
    """
    joined = freq.where(F.col("v").isNotNull()).join(fences, ["ds", "pos"])
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    far = F.abs(F.col("v") - F.col("mean")) / F.col("std") > 3
    return joined.groupBy("ds", "pos").agg(
        F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("iqr_outliers"),
        F.when(
            F.max("std") > 0,
            F.sum(F.when((F.col("std") > 0) & far, F.col("cnt")).otherwise(0)),
        ).alias("zscore_outliers"),
    )


def dataset_columns(freq: DataFrame, names: DataFrame, max_distinct: int) -> DataFrame:
    """One row per data set and column: ``ds, pos, name, numeric, rows, missing,
    distinct, min, max, mean, std, median, iqr, outliers``.

    ``names`` holds ``pos``, ``name`` and ``numeric``, and ``ds`` if the data
    sets have different columns.
    """
    stats = column_statistics(freq, max_distinct).persist()
    iqr = F.col("q3") - F.col("q1")
    fences = stats.where(F.col("q1").isNotNull()).select(
        "ds", "pos", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"), "mean", "std")
    return stats.join(outlier_counts(freq, fences), ["ds", "pos"], "left").join(
        names, [c for c in ("ds", "pos") if c in names.columns]).select(
        "ds", "pos", "name", "numeric", (F.col("missing") + F.col("non_null")).alias("rows"), "missing", "distinct",
        F.col("vmin").alias("min"), F.col("vmax").alias("max"), "mean", "std", "median",
        iqr.alias("iqr"), F.coalesce("iqr_outliers", F.lit(0)).alias("outliers"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row ``(rows, duplicate_rows)``: rows beyond the first of each group
    of identical rows.  Nulls equal nulls and NaN equals NaN, as in Spark's
    grouping.  Only a 128-bit digest of each row is shuffled, and the partial
    aggregate folds hot groups before that."""
    groups = df.groupBy(*row_digest(df.columns)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def semantic_type_expr(base: Column, distinct: Column, rows: Column) -> Column:
    """numeric splits into categorical_candidate when u < 50 and u/N < 0.05."""
    return F.when(
        (base == "numeric") & (distinct < 50) & (F.try_divide(distinct.cast("double"), rows) < 0.05),
        F.lit("categorical_candidate"),
    ).otherwise(base)


def semantic_type_of(base: str, distinct: int, rows: int) -> str:
    if base == "numeric" and distinct < 50 and rows > 0 and distinct / rows < 0.05:
        return "categorical_candidate"
    return base


# ---------------------------------------------------------------------------
# Profile of one table
# ---------------------------------------------------------------------------


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("semantic_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("missing_pct", T.DoubleType()),
        T.StructField("non_null", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("distinct_ratio", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("iqr", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("iqr_outliers", T.LongType()),
        T.StructField("zscore_outliers", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


class TableProfile:
    """Exact profile of one DataFrame; every part is computed once, on demand.

    ``columns`` holds one dict per column in schema order with the fields
    of :data:`PROFILE_SCHEMA`.  ``frame`` gives the same as a DataFrame.
    """

    def __init__(self, df: DataFrame, name: str = "table"):
        self.df = df
        self.name = name
        self.spark = df.sparkSession
        self.specs = column_specs(df)

    # -- distributed parts -------------------------------------------------

    @cached_property
    def freq(self) -> DataFrame:
        return frequency_table(cells_of(self.df, self.name, self.specs)).persist()

    @cached_property
    def _first(self) -> dict[int, dict]:
        """Counts, cardinality, means and ranges, from the frequency table."""
        rows = first_moments(self.freq)
        found = {r["pos"]: r.asDict() for r in rows.collect()}
        # A table without rows has no cells to count.
        none = dict.fromkeys(rows.columns) | {"missing": 0, "non_null": 0, "distinct": 0}
        return {s.position: found.get(s.position, none) for s in self.specs}

    @cached_property
    def _moments(self) -> dict[int, dict]:
        """Deviations and quartiles besides, in a second aggregate.

        The quartile method is chosen per column from its distinct count: a
        weighted percentile while it has at most ``BUCKET_VALUES`` values, the
        bucketed rank search beyond that.
        """
        first = self._first
        numeric = [s.position for s in self.specs if s.numeric and (first[s.position]["nv"] or 0) > 0]
        if not numeric:
            return {p: {**m, "std": None, "q1": None, "median": None, "q3": None} for p, m in first.items()}
        big = [p for p in numeric if first[p]["distinct"] > BUCKET_VALUES]
        small = [p for p in numeric if p not in big]
        means = self.spark.createDataFrame([(self.name, p, first[p]["mean"]) for p in numeric],
                                           "ds string, pos int, mean double")
        second = {r["pos"]: r.asDict() for r in second_moments(self.freq, F.broadcast(means), small).collect()}
        if big:
            moments = self.spark.createDataFrame([(self.name, p, int(first[p]["nv"])) for p in big],
                                                 "ds string, pos int, nv long")
            wide = max(first[p]["distinct"] for p in big)
            for r in exact_quantiles(self.freq.where(F.col("pos").isin(big)), moments, QUARTILES, wide).collect():
                second[r["pos"]].update(q1=r["q_0"], median=r["q_1"], q3=r["q_2"])
        out = {}
        for p, m in first.items():
            sec = second.get(p, {})
            nv = m["nv"] or 0
            ss = sec.get("ss")
            std = math.sqrt(ss / (nv - 1)) if nv >= 2 and ss is not None else None
            out[p] = {**m, "std": std, "q1": sec.get("q1"), "median": sec.get("median"), "q3": sec.get("q3")}
        return out

    @cached_property
    def _repeats(self) -> tuple[int, int]:
        return tuple(duplicate_row_count(self.df).first())

    @cached_property
    def row_count(self) -> int:
        """Taken from whatever has been computed already, else a plain count."""
        if "_first" in self.__dict__ and self._first:
            any_pos = next(iter(self._first.values()))
            return int(any_pos["missing"] + any_pos["non_null"])
        if "_repeats" in self.__dict__:
            return int(self._repeats[0])
        return self.df.count()

    @cached_property
    def summary_columns(self) -> list[dict]:
        """Missing counts, means, deviations, ranges and bytes of every column
        in one aggregate over the rows, without the frequency table."""
        aggs = [F.count(F.lit(1)).alias("rows")]
        for s in self.specs:
            col, i = qcol(s.name), s.position
            present = ~is_missing(col, s.dtype)
            aggs.append(F.count_if(present).alias(f"n{i}"))
            if s.numeric:
                v = F.when(present, normalized_double(col))
                aggs += [f(v).alias(f"{k}{i}") for k, f in (("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))]
            elif s.kind in ("string", "binary"):
                aggs.append(F.sum(F.octet_length(col)).alias(f"bytes{i}"))
        r = self.df.agg(*aggs).first().asDict()
        n, out = r["rows"], []
        for s in self.specs:
            i, filled = s.position, r[f"n{s.position}"]
            nbytes = r.get(f"bytes{i}") if s.kind in ("string", "binary") else filled * (type_width(s.dtype) or 0)
            out.append({
                "column_name": s.name, "position": i, "data_type": s.type_name, "kind": s.kind, "row_count": n,
                "missing_count": n - filled, "missing_pct": (100.0 * (n - filled) / n) if n else 0.0, "non_null": filled,
                "mean": r.get(f"mean{i}"), "std": r.get(f"std{i}"), "min": r.get(f"min{i}"), "max": r.get(f"max{i}"),
                "bytes": int(nbytes or 0)})
        return out

    @cached_property
    def constant_columns(self) -> list[dict]:
        """Columns with at most one distinct non-missing value: those whose
        least and greatest value are equal, from one aggregate over the rows
        unless the frequency table is there already."""
        if "_first" in self.__dict__:
            return [c for c in self.basic_columns if c["distinct_count"] <= 1]
        aggs = []
        for s in self.specs:
            col = qcol(s.name)
            if s.kind == "floating":
                col = normalized_double(col)
            elif s.kind in ("binary", "other"):
                col = distinct_key(col, s.dtype)
            value = F.when(~is_missing(qcol(s.name), s.dtype), col)
            least, greatest = F.min(value), F.max(value)
            aggs.append(F.when(least.isNull(), 0).when(least == greatest, 1).otherwise(2))
        found = self.df.agg(*aggs).first() if aggs else ()
        return [{"column_name": s.name, "position": s.position, "distinct_count": n}
                for s, n in zip(self.specs, found) if n <= 1]

    @property
    def counted_columns(self) -> list[dict]:
        """Missing counts, means and bytes by the cheapest way: from the
        frequency table if it is there already."""
        return self.basic_columns if "_first" in self.__dict__ else self.summary_columns

    @cached_property
    def _quantiles(self) -> dict[int, tuple]:
        return {
            pos: (m["q1"], m["median"], m["q3"])
            for pos, m in self._moments.items()
            if m["q1"] is not None and self.specs[pos - 1].numeric
        }

    @cached_property
    def _outliers(self) -> dict[int, tuple]:
        fence_rows = []
        for s in self.specs:
            q = self._quantiles.get(s.position)
            if q is None:
                continue
            q1, _, q3 = q
            iqr = q3 - q1
            m = self._moments[s.position]
            fence_rows.append((self.name, s.position, q1 - 1.5 * iqr, q3 + 1.5 * iqr, m["mean"], m["std"]))
        if not fence_rows:
            return {}
        fences = self.spark.createDataFrame(
            fence_rows, "ds string, pos int, lower double, upper double, mean double, std double"
        )
        rows = outlier_counts(self.freq, F.broadcast(fences)).collect()
        return {r["pos"]: (r["iqr_outliers"], r["zscore_outliers"]) for r in rows}

    @cached_property
    def duplicate_rows(self) -> int:
        return int(self._repeats[1])

    # -- assembled results -------------------------------------------------

    def column(self, name: str) -> dict:
        for c in self.columns:
            if c["column_name"] == name:
                return c
        raise KeyError(name)

    @cached_property
    def basic_columns(self) -> list[dict]:
        """Counts, cardinality, means and bytes; no deviations, quartiles or outliers."""
        first = self._first
        n = self.row_count
        out = []
        for s in self.specs:
            m = first[s.position]
            distinct = int(m["distinct"])
            width = type_width(s.dtype)
            if s.kind == "string":
                nbytes = int(m["str_bytes"] or 0)
            elif s.kind == "binary":
                nbytes = int(m["bin_bytes"] or 0)
            else:
                nbytes = int(m["non_null"]) * (width or 0)
            base = base_semantic_type(s.dtype)
            out.append(
                {
                    "column_name": s.name,
                    "position": s.position,
                    "data_type": s.type_name,
                    "kind": s.kind,
                    "semantic_type": semantic_type_of(base, distinct, n),
                    "row_count": n,
                    "missing_count": int(m["missing"]),
                    "missing_pct": (100.0 * m["missing"] / n) if n else 0.0,
                    "non_null": int(m["non_null"]),
                    "distinct_count": distinct,
                    "distinct_ratio": (distinct / n) if n else 0.0,
                    "mean": m["mean"] if s.numeric else None,
                    "min": m["vmin"] if s.numeric else None,
                    "max": m["vmax"] if s.numeric else None,
                    "bytes": nbytes,
                }
            )
        return out

    @cached_property
    def columns(self) -> list[dict]:
        out = []
        for c in self.basic_columns:
            c = {**c, "std": self._moments[c["position"]]["std"]}
            q = self._quantiles.get(c["position"])
            if q is not None:
                q1, med, q3 = q
                iqr = q3 - q1
                c.update(q1=q1, median=med, q3=q3, iqr=iqr, lower=q1 - 1.5 * iqr, upper=q3 + 1.5 * iqr)
                io, zo = self._outliers.get(c["position"], (0, None))
                c.update(iqr_outliers=int(io), zscore_outliers=None if zo is None else int(zo))
            else:
                c.update(q1=None, median=None, q3=None, iqr=None, lower=None, upper=None,
                         iqr_outliers=None, zscore_outliers=None)
            out.append(c)
        return out

    @property
    def frame(self) -> DataFrame:
        names = PROFILE_SCHEMA.fieldNames()
        return self.spark.createDataFrame([tuple(c.get(k) for k in names) for c in self.columns], PROFILE_SCHEMA)

    @property
    def column_count(self) -> int:
        return len(self.specs)

    @property
    def missing_cells(self) -> int:
        return sum(c["missing_count"] for c in self.counted_columns)

    @property
    def anomalies(self) -> int:
        return sum(c["iqr_outliers"] or 0 for c in self.columns)

    def type_counts(self) -> dict:
        kinds = [s.kind for s in self.specs]
        return {
            "numeric_columns": sum(k in NUMERIC_KINDS for k in kinds),
            "categorical_columns": sum(k == "string" for k in kinds),
            "datetime_columns": sum(k == "datetime" for k in kinds),
        }

    def top_values(self, positions: list[int], k: int = 10) -> DataFrame:
        """``(pos, rank, value, count)``: the k most frequent non-null values
        of the given columns, count descending, then value text ascending.

        The row-number filter becomes a window group limit that Spark also
        applies before the shuffle, so each task sends at most k rows per
        column.
        """
        floats = [s.position for s in self.specs if s.kind == "floating"]
        text = F.when(F.col("pos").isin(floats), plain_number_text(F.col("v"))).otherwise(F.col("k")) \
            if floats else F.col("k")
        w = Window.partitionBy("pos").orderBy(F.col("cnt").desc(), F.col("value"))
        return (
            self.freq.where(F.col("k").isNotNull() & F.col("pos").isin(positions))
            .select("pos", text.alias("value"), "cnt")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("pos", F.col("rank").cast("int").alias("rank"), "value", F.col("cnt").alias("count"))
        )

    def release(self) -> None:
        if "freq" in self.__dict__:
            self.freq.unpersist()
