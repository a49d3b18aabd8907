"""Key discovery, outer merges, conflict detection and the golden record.

Folding full outer joins on one key gives, for every key that any source has,
all combinations of the sources' rows with that key.  So the merge starts from
the list of keys and left-joins each source to it: every source is shuffled
once, whatever their number.  The same list counts each key's rows by source;
it tells the size of every step without joining anything, and which keys are
so frequent that their rows must be dealt to several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import is_present, qcol, row_digest, value_text
from tablewise.functions.joins import join_few
from tablewise.functions.storage import stored
from tablewise.operators.features import (
    attach_key_aggregates,
    key_aggregates,
    ratio_features,
    sentinel_to_null,
)
from tablewise.operators.columns import missing_and_bytes
from tablewise.operators.profile import TableProfile

TAG_COLUMN = "_source_dataset"
SUITABILITY_ORDER = {"excellent": 0, "good": 1, "fair": 2, "poor": 3}


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Append ``_source_dataset`` holding the source's name."""
    return df.withColumn(TAG_COLUMN, F.lit(name))


def suffix_source(i: int) -> str:
    return f"_source_{i}"


def suffix_plain(i: int) -> str:
    return f"_{i + 1}"


#: Rows of the merged table that one task should make of one key.
ROWS_PER_TASK = 2_000_000


@dataclass
class MergeStep:
    step: int
    source: str
    rows_before: int
    rows_after: int
    distinct_keys: int
    clashes: list[tuple[str, str]]
    conflicts: dict[str, int]

    @property
    def row_growth(self) -> int:
        return self.rows_after - self.rows_before

    @property
    def duplicate_key_conflicts(self) -> int:
        return self.rows_after - self.distinct_keys


@dataclass
class MergeResult:
    df: DataFrame
    key: str
    steps: list[MergeStep] = field(default_factory=list)
    conflict_frames: list[DataFrame] = field(default_factory=list)
    features: list[str] = field(default_factory=list)
    source_names: list[str] = field(default_factory=list)
    source_columns: set[str] = field(default_factory=set)
    copies: dict[str, list[str]] = field(default_factory=dict)
    duplicate_rows: int | None = None


def key_counts(sources: list[DataFrame], key: str, distinct: bool = False) -> DataFrame:
    """``_key``, null included, with the number of rows ``n0``, ``n1``, ... that
    each source has of it, and with ``distinct`` of different rows ``d0``, ..."""
    rows = reduce(DataFrame.union, [
        df.select(qcol(key).alias("_key"), F.lit(i).alias("_at"), *(row_digest(df.columns) if distinct else ()))
        for i, df in enumerate(sources)])
    if distinct:
        rows = rows.toDF("_key", "_at", "_d1", "_d2").groupBy("_key", "_at", "_d1", "_d2").agg(F.count("*").alias("_n"))
    n = F.col("_n") if distinct else F.lit(1)
    each = range(len(sources))
    aggs = [F.sum(F.when(F.col("_at") == i, n).otherwise(0)).cast("bigint").alias(f"n{i}") for i in each]
    if distinct:
        aggs += [F.count_if(F.col("_at") == i).alias(f"d{i}") for i in each]
    return stored(rows.groupBy("_key").agg(*aggs))


def _combinations(names: list[str]) -> Column:
    """Merged rows of a key with so many rows in each source: those without any
    add a row of nulls; rows without a key stay by themselves."""
    counts = [F.col(n).cast("decimal(38,0)") for n in names]
    every = reduce(lambda a, b: (a * b).cast("decimal(38,0)"), [F.greatest(c, F.lit(1)) for c in counts])
    return F.when(F.col("_key").isNull(), reduce(Column.__add__, counts)).when(
        F.greatest(F.lit(0), *counts) > 0, every).otherwise(0)


def merge_on_key(sources: list[DataFrame], key: str, counts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The sources' full outer equi-join on ``key``, which comes first.

    Other column names must not clash.  Null keys never match.  A key that
    makes more than ``rows_per_task`` rows is cut up: the source with most of
    its rows deals them to that many parts, each of which gets all rows that
    the other sources have of it.
    """
    names = [f"n{i}" for i in range(len(sources))]
    keyed, most = counts.where("_key IS NOT NULL"), F.greatest(F.lit(0), *names)
    largest, *unkeyed = counts.agg(
        F.max(F.when(F.col("_key").isNotNull(), _combinations(names))),
        *[F.sum(F.when(F.col("_key").isNull(), F.col(n))) for n in names]).first()
    keys, on, hot = keyed.select("_key"), ["_key"], None
    if (largest or 0) > rows_per_task:
        hot = keyed.where(_combinations(names) > rows_per_task).select(
            "_key", F.least(F.ceil(_combinations(names) / rows_per_task), most).cast("int").alias("_parts"),
            (F.array_position(F.array(*names), most) - 1).alias("_dealt"))
        every = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        keys, on = join_few(keys, hot, "_key", "left").withColumn("_part", F.explode(every)), ["_key", "_part"]
    merged, outputs = keys, []
    for i, df in enumerate(sources):
        own = [c for c in df.columns if c != key]
        side = df.where(qcol(key).isNotNull()).select(qcol(key).alias("_key"), *[qcol(c) for c in own])
        if hot is not None:
            one = F.array(F.floor(F.rand(i) * F.col("_parts")).cast("int"))
            side = join_few(side, hot, "_key", "left").withColumn(
                "_part", F.explode(F.when(F.col("_dealt") == i, one).otherwise(every))).drop("_parts", "_dealt").withColumn(f"_has{i}", F.lit(True))
        merged = merged.join(side, on, "left")
        outputs += own
    if hot is not None:
        # A part that got none of the dealt rows would repeat the others' rows.
        merged = merged.where(F.col("_dealt").isNull() | F.get(F.array(*[f"_has{i}" for i in range(len(sources))]), F.col("_dealt").cast("int")))
    merged = merged.select(F.col("_key").alias(key), *[qcol(c) for c in outputs])
    for df, n in zip(sources, unkeyed):
        if n:
            merged = merged.unionByName(df.where(qcol(key).isNull()), allowMissingColumns=True)
    return merged


def outer_merge(
    sources: list[tuple[str, DataFrame]],
    key: str,
    suffix=suffix_source,
    compare: bool = True,
    skip_compare: tuple[str, ...] = (TAG_COLUMN,),
    details: bool = False,
    repeats: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> MergeResult:
    """Left-to-right full outer merge of named sources on ``key``.

    A non-key column of source ``i`` whose name already exists is renamed
    with ``suffix(i)``.  With ``compare``, every step records its row
    growth, distinct keys (a null key counting as one) and, per clashing
    column, the rows where both values are present and differ; with
    ``details`` it also keeps those conflicting rows.  With ``repeats``, the
    merged table's repeated rows are counted, from those of its sources.
    """
    for name, df in sources:
        if key not in df.columns:
            raise ValueError(f"merge key {key!r} missing from source {name!r}")
    taken, renamed, clashes, copies = {key}, [], [], {}
    for i, (_, df) in enumerate(sources):
        names = {c: c + suffix(i) if c in taken and c != key else c for c in df.columns}
        renamed.append(df.select(*[qcol(c).alias(new) for c, new in names.items()]))
        clashes.append([(c, new) for c, new in names.items() if c != new])
        for c, new in clashes[-1]:
            copies.setdefault(c, []).append(new)
        taken |= set(names.values())
    counts = key_counts(renamed, key, repeats)
    df = merge_on_key(renamed, key, counts, rows_per_task)
    result = MergeResult(df, key, source_names=[n for n, _ in sources], copies=copies,
                         source_columns={c for _, source in sources for c in source.columns})
    compared = [[(c, new) for c, new in step if c not in skip_compare and not c.startswith(TAG_COLUMN)] for step in clashes]
    if repeats:
        result.df = stored(df)
        result.duplicate_rows = _repeated_rows(counts, len(sources))
    if compare:
        result.steps = _steps(result, counts, compared)
    if details:
        for i, step in enumerate(compared):
            if step:  # only the clashing columns of the sources so far
                wanted = {key, *(c for c, _ in step)}
                narrow = [(n, s.select(*[qcol(c) for c in s.columns if c in wanted])) for n, s in sources[:i + 1]]
                result.conflict_frames.append(conflict_rows(
                    outer_merge(narrow, key, suffix, compare=False, rows_per_task=rows_per_task).df, key, step, i))
    return result


def _repeated_rows(counts: DataFrame, sources: int) -> int:
    """Repeated rows of the merge: equal rows are equal in every source's part.
    Rows without a key are told apart by source, as a source's tag does."""
    total = [_combinations([f"{c}{i}" for i in range(sources)]) for c in "nd"]
    return int(counts.agg(F.sum(total[0] - total[1])).first()[0] or 0)


def _steps(result: MergeResult, counts: DataFrame, clashes: list[list[tuple[str, str]]]) -> list[MergeStep]:
    """Size and conflicts of every step."""
    each, aggs = range(len(clashes)), []
    for i in each:
        names = [f"n{j}" for j in range(i + 1)]
        aggs += [F.sum(_combinations(names)), F.count_if(F.greatest(F.lit(0), *names) > 0)]
    sizes = [int(x or 0) for x in counts.agg(*aggs).first()]
    cells = [(i, c, new) for i in each for c, new in clashes[i]]
    found = []
    if cells:
        types = {f.name: f.dataType for f in result.df.schema}
        per_key = result.df.groupBy(qcol(result.key).alias("_key")).agg(*[
            F.count_if(_differ(c, new, types)).alias(f"c{at}") for at, (_, c, new) in enumerate(cells)])
        # Later sources repeat a step's rows as often as they have the key.
        later = [reduce(Column.__mul__, [F.greatest(f"n{j}", F.lit(1)) for j in each[i + 1:]], F.lit(1)) for i in each]
        found = per_key.join(counts, "_key").agg(*[
            F.sum((F.col(f"c{at}") / later[i]).cast("bigint")) for at, (i, _, _) in enumerate(cells)]).first()
    conflicts = [{} for _ in each]
    for (i, c, _), n in zip(cells, found):
        conflicts[i][c] = int(n or 0)
    return [MergeStep(i, result.source_names[i], sizes[2 * i - 2], sizes[2 * i], sizes[2 * i + 1], clashes[i], conflicts[i])
            for i in each[1:]]


def _differ(base: str, new: str, types: dict) -> Column:
    """Both values are present and unequal."""
    return is_present(qcol(base), types[base]) & is_present(qcol(new), types[new]) & (qcol(base) != qcol(new))


def conflict_rows(joined: DataFrame, key: str, clashes: list[tuple[str, str]], step: int) -> DataFrame:
    """One row per conflicting cell: key, column, existing and new value text."""
    types = {f.name: f.dataType for f in joined.schema}
    entries = [F.when(_differ(base, new, types), F.struct(
        F.lit(base).alias("column_name"), value_text(qcol(base), types[base]).alias("existing_value"),
        value_text(qcol(new), types[new]).alias("new_value"))) for base, new in clashes]
    return joined.select(
        qcol(key).alias(key), F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull()))
    ).select(F.lit(step).alias("step"), key, "column_name", "existing_value", "new_value",
             F.lit("keep_existing").alias("resolution"))


def resolve_conflicts(merged: MergeResult) -> DataFrame:
    """Collapse each clashing column into its unsuffixed name, taking the
    first non-null of the base value and its suffixed copies in source order."""
    copied = {new for names in merged.copies.values() for new in names}
    return merged.df.select(*[F.coalesce(*[qcol(x) for x in (c, *merged.copies.get(c, ()))]).alias(c)
                              for c in merged.df.columns if c not in copied])


# ---------------------------------------------------------------------------
# Key discovery
# ---------------------------------------------------------------------------


def shared_columns(sources: list[tuple[str, DataFrame]]) -> list[str]:
    first = sources[0][1].columns
    return [c for c in first if all(c in df.columns for _, df in sources[1:])]


def key_name_score(name: str, n_sources: int) -> int:
    """10 when the upper-cased name contains ID or KEY, 2 per source, and
    up to 10 more for short names."""
    up = name.upper()
    return (10 if ("ID" in up or "KEY" in up) else 0) + 2 * n_sources + max(0, 10 - len(name))


def common_key_profile(sources: list[tuple[str, DataFrame]], samples: int = 3) -> DataFrame:
    """Per shared column and source: distinct values, nulls, null percent and samples.

    Uses each source's frequency table restricted to the shared columns.
    """
    shared = shared_columns(sources)
    spark = sources[0][1].sparkSession
    rows = []
    for name, df in sources:
        sub = df.select(*[qcol(c) for c in shared])
        p = TableProfile(sub, name)
        top = p.top_values([c["position"] for c in p.basic_columns], samples).collect()
        by_pos: dict[int, list] = {}
        for r in top:
            by_pos.setdefault(r["pos"], []).append((r["rank"], r["value"]))
        for c in p.basic_columns:
            n = p.row_count
            vals = [v for _, v in sorted(by_pos.get(c["position"], []))]
            rows.append((c["column_name"], name, c["distinct_count"], c["missing_count"],
                         100.0 * c["missing_count"] / n if n else 0.0, vals))
        p.release()
    return spark.createDataFrame(
        rows, "column_name string, source string, distinct_count bigint, null_count bigint, null_pct double, "
              "samples array<string>")


def union_distinct_counts(sources: list[tuple[str, DataFrame]], columns: list[str]) -> dict[str, int]:
    """Distinct non-null values per column over the union of all sources.

    Values are compared with their types: numeric columns by value as
    double when the sources disagree on the numeric type, so 1 and 1.0 match.
    """
    spark = sources[0][1].sparkSession
    if not columns:
        return {}
    parts = []
    for _, df in sources:
        entries = []
        for c in columns:
            types = {type(d.schema[c].dataType) for _, d in sources}
            dt = df.schema[c].dataType
            col = qcol(c)
            from tablewise.functions.types import kind as _kind

            if len(types) > 1 and all(_kind(d.schema[c].dataType) in ("integer", "floating", "decimal")
                                       for _, d in sources):
                key = F.when(is_present(col, dt), col.cast("double").cast("string"))
            else:
                key = F.when(is_present(col, dt), col.cast("string"))
            entries.append(F.struct(F.lit(c).alias("c"), key.alias("v")))
        parts.append(df.select(F.inline(F.array(*entries))))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.lit(1).alias("one")) \
        .groupBy("c").agg(F.count(F.lit(1)).alias("u")).collect()
    out = {c: 0 for c in columns}
    out.update({r["c"]: int(r["u"]) for r in counts})
    return out


def key_candidates(sources: list[tuple[str, DataFrame]]) -> list[dict]:
    """Shared columns with mean null percent, union distinct count,
    suitability grade and name score."""
    shared = shared_columns(sources)
    distinct = union_distinct_counts(sources, shared)
    nulls: dict[str, list[float]] = {c: [] for c in shared}
    for _, df in sources:
        aggs = [F.count(F.lit(1)).alias("__n")] + [
            F.count_if(~is_present(qcol(c), df.schema[c].dataType)).alias(f"m{i}") for i, c in enumerate(shared)
        ]
        r = df.agg(*aggs).collect()[0]
        n = r["__n"]
        for i, c in enumerate(shared):
            nulls[c].append(100.0 * r[f"m{i}"] / n if n else 0.0)
    out = []
    for c in shared:
        mean_null = sum(nulls[c]) / len(nulls[c])
        u = distinct[c]
        if mean_null > 50:
            grade = "poor"
        elif mean_null > 20:
            grade = "fair"
        elif u < 1000:
            grade = "good"
        else:
            grade = "excellent"
        out.append({"column_name": c, "mean_null_pct": mean_null, "distinct_count": u, "suitability": grade,
                    "score": key_name_score(c, len(sources))})
    return out


def key_suitability(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    cands = sorted(key_candidates(sources),
                   key=lambda c: (SUITABILITY_ORDER[c["suitability"]], -c["distinct_count"], c["column_name"]))
    rows = [(c["column_name"], c["mean_null_pct"], c["distinct_count"], c["suitability"], i + 1)
            for i, c in enumerate(cands)]
    return sources[0][1].sparkSession.createDataFrame(
        rows, "column_name string, mean_null_pct double, distinct_count bigint, suitability string, rank int")


def rank_key_candidates(cands: list[dict]) -> list[dict]:
    return sorted(cands, key=lambda c: (-c["score"], SUITABILITY_ORDER[c["suitability"]], c["column_name"]))


def key_discovery(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    ranked = rank_key_candidates(key_candidates(sources))
    rows = [(c["column_name"], c["distinct_count"], c["mean_null_pct"], c["suitability"], c["score"], i + 1, i == 0)
            for i, c in enumerate(ranked)]
    return sources[0][1].sparkSession.createDataFrame(
        rows, "column_name string, distinct_count bigint, mean_null_pct double, suitability string, score int, "
              "rank int, chosen boolean")


def choose_merge_key(sources: list[tuple[str, DataFrame]]) -> tuple[str, int]:
    """Highest name score; ties go to the better suitability, then the name."""
    shared = shared_columns(sources)
    if not shared:
        raise ValueError("the sources share no column to merge on")
    scores = {c: key_name_score(c, len(sources)) for c in shared}
    best = max(scores.values())
    tied = [c for c in shared if scores[c] == best]
    if len(tied) == 1:
        return tied[0], best
    sub = [(n, df.select(*[qcol(c) for c in tied])) for n, df in sources]
    ranked = rank_key_candidates(key_candidates(sub))
    return ranked[0]["column_name"], best


# ---------------------------------------------------------------------------
# Golden record
# ---------------------------------------------------------------------------


def golden_record(sources: list[tuple[str, DataFrame]], key: str | None = None,
                  details: bool = False) -> MergeResult:
    """Tag, remove sentinels and add ratios per source; merge with conflict
    counts at every step; then attach per-key aggregates."""
    if key is None:
        key, _ = choose_merge_key(sources)
    prepared, features = [], []
    for name, df in sources:
        d = sentinel_to_null(tag_source(df, name))
        d, added = ratio_features(d)
        features += [a for a in added if a not in features]
        prepared.append((name, d))
    merged = outer_merge(prepared, key, details=details, repeats=True)
    aggs = key_aggregates(merged.df, key)
    merged.features = features + [c for c in aggs.columns if c != key]
    merged.source_columns = {c for _, df in sources for c in df.columns}
    merged.df = attach_key_aggregates(merged.df, key, aggs)
    return merged


def merge_report(merged: MergeResult) -> dict:
    """Size, sources, joins, conflicts, created features, completeness,
    repeated rows and logical size of a golden record.

    Rows repeat as they did before the per-key aggregates came in, since equal
    rows have equal keys.  ``new_columns`` are all that no source has by name:
    features, tags and renamed columns.
    """
    df = merged.df
    light = missing_and_bytes(df)
    n, w = light["rows"], light["columns"]
    cells = n * w
    made = {f + s for f in merged.features for s in ["", *map(suffix_source, range(1, len(merged.source_names)))]}
    return {
        "total_rows": n,
        "total_columns": w,
        "sources": len(merged.source_names),
        "joins": len(merged.source_names) - 1,
        "duplicate_key_conflicts": sum(s.duplicate_key_conflicts for s in merged.steps),
        "value_conflicts": sum(
            n for s in merged.steps for c, n in s.conflicts.items() if c not in merged.features),
        "features_created": sum(c in made for c in df.columns),
        "feature_names": [c for c in df.columns if c in made][:10],
        "new_columns": [c for c in df.columns if c not in merged.source_columns],
        "completeness_pct": 100.0 * (1 - light["missing_cells"] / cells) if cells else 100.0,
        "duplicate_rows": merged.duplicate_rows,
        "size_bytes": light["bytes"],
    }
