"""One spelling for text values that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import stored
from tablewise.functions.types import kind


def folded(text: Column) -> Column:
    """Equal for variants: outer white space gone, inner runs one blank, lower case."""
    return F.lower(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")))


def spelling_variants(df: DataFrame) -> DataFrame:
    """``column_name, spelling, standard, row_count`` for every text value that
    is not the most frequent of its variants (ties: the first in code-point
    order).  Rows are counted per value first, so frequent values cost little;
    nulls are no spelling."""
    names = [f.name for f in df.schema.fields if kind(f.dataType) == "string"]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, spelling string, standard string, row_count bigint")
    cells = df.select(*[qcol(c) for c in names]).unpivot([], [qcol(c) for c in names], "column_name", "spelling")
    counts = stored(cells.where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")).withColumn("folded", folded(F.col("spelling"))))
    groups = counts.groupBy("column_name", "folded").agg(
        F.min(F.struct(-F.col("row_count"), "spelling")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return counts.join(groups.select("column_name", "folded", F.col("first.spelling").alias("standard")),
                       ["column_name", "folded"]).where("spelling != standard").select(
        "column_name", "spelling", "standard", "row_count")


def with_standard_spellings(df: DataFrame, variants: DataFrame) -> DataFrame:
    """``df`` with every spelling in ``variants`` replaced by its standard."""
    columns = df.columns
    for name in [r[0] for r in variants.select("column_name").distinct().collect()]:
        known = variants.where(F.col("column_name") == name).select(
            F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard"))
        df = df.join(known, qcol(name) == F.col("_spelling"), "left").select(
            *[F.coalesce("_standard", qcol(c)).alias(c) if c == name else qcol(c) for c in columns])
    return df
