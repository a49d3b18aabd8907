"""A cleaner that is fitted once and then cleans any later rows alike.

Its figures are one row per column, so they can be stored as a table and read
back in another session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import is_missing, qcol
from tablewise.functions.storage import stored
from tablewise.functions.types import is_numeric
from tablewise.operators.clean import outlier_flagged
from tablewise.operators.profile import TableProfile

FIGURES = ("column_name string, dropped boolean, fill_number double, fill_text string, lower double, upper double, "
           "median double, divisor double")


def _filled(df: DataFrame, figure: dict) -> Column:
    """A column with its gaps filled; numbers become doubles, gaps or not."""
    name = figure["column_name"]
    column, dtype = qcol(name), df.schema[name].dataType
    if is_numeric(dtype):
        return F.when(is_missing(column, dtype), F.lit(figure["fill_number"])).otherwise(column.cast("double"))
    return F.coalesce(column, F.lit(figure["fill_text"]).cast(dtype)) if figure["fill_text"] is not None else column


def _prepared(df: DataFrame, figures: list[dict]) -> DataFrame:
    """``df`` as far as ``figures`` go: without dropped columns, filled, capped
    and scaled.  Columns without figures pass unchanged."""
    known = {f["column_name"]: f for f in figures}
    columns = []
    for name in df.columns:
        figure = known.get(name)
        if figure is None:
            columns.append(qcol(name))
        elif not figure["dropped"]:
            value = _filled(df, figure)
            if figure["lower"] is not None:
                value = F.least(F.greatest(value, F.lit(figure["lower"])), F.lit(figure["upper"]))
            if figure["divisor"] is not None:
                value = (value - figure["median"]) / figure["divisor"]
            columns.append(value.alias(name))
    return df.select(*columns)


def fit_cleaner(past: DataFrame, unchanged: tuple[str, ...] = ()) -> DataFrame:
    """The figures of every column of ``past`` but those ``unchanged``.

    Constant columns and those more than half missing are dropped.  Gaps get the
    mean, above 10% missing the median, and in other than numeric columns the
    most frequent value; columns without gaps get a value too, as later rows may
    have some.  Columns with outliers have the fences after filling, and the
    median and quartile distance after capping and removal of repeated rows.
    """
    profile = TableProfile(past)
    constant = {c["column_name"] for c in profile.constant_columns}
    columns = [c for c in profile.columns if c["column_name"] not in unchanged]
    kept = [c for c in columns if c["column_name"] not in constant and c["missing_pct"] <= 50]
    texts = [c["position"] for c in kept if c["kind"] in ("string", "boolean", "datetime")]
    modes = {r["pos"]: r["value"] for r in profile.top_values(texts, 1).collect()} if texts else {}
    figures = {c["column_name"]: dict.fromkeys([f.split()[0] for f in FIGURES.split(", ")]) | {
        "column_name": c["column_name"], "dropped": c not in kept} for c in columns}
    for c in kept:
        figures[c["column_name"]] |= {"fill_number": c["median"] if c["missing_pct"] > 10 else c["mean"], "fill_text": modes.get(c["position"])}

    flagged = [c["column_name"] for c in outlier_flagged(profile) if c in kept]
    profile.release()
    if flagged:
        filled = TableProfile(_prepared(past, list(figures.values())).select(*map(qcol, flagged)))
        for c in filled.columns:
            figures[c["column_name"]] |= {"lower": c["lower"], "upper": c["upper"]}
        filled.release()
        capped = stored(_prepared(past, list(figures.values())).dropDuplicates())
        last = TableProfile(capped.select(*map(qcol, flagged)))
        for c in last.columns:
            figures[c["column_name"]] |= {"median": c["median"], "divisor": c["iqr"] or 1.0}
        last.release()
    return past.sparkSession.createDataFrame([tuple(f.values()) for f in figures.values()], FIGURES)


def clean_fitted(df: DataFrame, figures: DataFrame) -> DataFrame:
    """Every row of ``df``, cleaned by stored figures alone."""
    return _prepared(df, [r.asDict() for r in figures.collect()])


def changed_cells(df: DataFrame, figures: DataFrame) -> DataFrame:
    """``figures`` with the cells of ``df`` that they fill, and then cap."""
    rows = [r.asDict() for r in figures.collect()]
    counts = []
    for i, f in enumerate(rows):
        gap = capped = F.lit(False)
        if not f["dropped"]:
            column, value = qcol(f["column_name"]), _filled(df, f)
            gap = is_missing(column, df.schema[f["column_name"]].dataType) & value.isNotNull()
            if f["lower"] is not None:
                capped = (value < f["lower"]) | (value > f["upper"])
        counts += [F.count_if(gap).alias(f"filled{i}"), F.count_if(capped).alias(f"capped{i}")]
    found = df.agg(*counts).first() if counts else ()
    return df.sparkSession.createDataFrame(
        [(*f.values(), found[2 * i], found[2 * i + 1]) for i, f in enumerate(rows)], FIGURES + ", filled bigint, capped bigint")
