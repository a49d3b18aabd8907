"""Column expressions on text that the SQL functions do not offer by themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def printed_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.array().cast("array<string>"))


def matches(text: Column, pattern: str) -> Column:
    """``start`` and ``end`` (in characters, end exclusive), ``value`` and the
    40 characters ``before`` each match of a pattern, from left to right.

    The text between matches gives their places.  The pattern must not match
    empty strings."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    one = "struct<start:bigint,end:bigint,value:string,before:string>"
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{one}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(F.coalesce(piece["value"], F.lit("")))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                        F.right(piece["gap"], F.lit(40)).alias("before"))
        return F.struct(end.cast("bigint").alias("at"),
                        F.concat(done["spans"], F.array(span.cast(one))).alias("spans"))

    # The last gap has no match after it.
    return F.aggregate(F.filter(found, lambda p: p["value"].isNotNull()), nothing, add, lambda done: done["spans"])
