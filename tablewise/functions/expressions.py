"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.types import kind


def qcol(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating column: both count as missing."""
    if kind(dtype) == "floating":
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def normalized_double(c: Column) -> Column:
    """Double value with -0.0 folded into 0.0, so equal numbers compare equal."""
    d = c.cast("double")
    return F.when(d == 0.0, F.lit(0.0)).otherwise(d)


def plain_number_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    ``1.0E8`` becomes ``100000000.0`` and ``1.5E-5`` becomes ``0.000015``;
    values already in plain form keep their text.  At least one fractional
    digit is always present.
    """
    s = c.cast("double").cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    digits = F.concat(lead, frac)
    point = exp + F.lit(1)
    ndig = F.length(digits)
    int_part = (
        F.when(point >= ndig, F.rpad(digits, point, "0"))
        .when(point <= 0, F.lit("0"))
        .otherwise(F.substring(digits, 1, point))
    )
    frac_part = (
        F.when(point >= ndig, F.lit("0"))
        .when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.substr(digits, point + 1))
    )
    expanded = F.concat(sign, int_part, F.lit("."), frac_part)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.instr(s, "E") > 0, expanded
    ).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Readable text of a value: strings as is, integers in decimal, doubles
    in plain shortest form with a fractional digit, timestamps as
    ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    k = kind(dtype)
    if k == "string":
        return c
    if k == "floating":
        return plain_number_text(c)
    if k == "binary":
        return F.hex(c)
    if k == "other":
        text = F.to_json(F.struct(c.alias("v")))  # {"v":...}
        return text.substr(F.lit(6), F.length(text) - 6)
    return c.cast("string")


def distinct_key(c: Column, dtype: T.DataType) -> Column:
    """String key under which two values count as the same distinct value.

    Values compare by type and exactly.  Floating -0.0 equals 0.0, NaN is
    missing (null key).  Binary values are keyed by their SHA-256 digest so
    that large file contents do not travel through the shuffle.
    """
    k = kind(dtype)
    if k == "string":
        return c
    if k == "floating":
        return F.when(F.isnan(c), F.lit(None)).otherwise(
            normalized_double(c).cast("string")
        )
    if k == "binary":
        return F.sha2(c, 256)
    if k == "other":
        return F.to_json(F.struct(c.alias("v")))
    return c.cast("string")


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that tell whole rows apart; nulls equal nulls."""
    values = [qcol(c) for c in columns]
    missing = [c.isNull() for c in values]  # hashing passes over nulls
    return [F.xxhash64(*missing, *values), F.xxhash64(F.lit(1), *reversed(values), *missing)]


def half_even(c: Column, places: int) -> Column:
    """Round half to even, as Python's round and format do."""
    return F.bround(c, places)


def fixed(c: Column, places: int) -> Column:
    """Text of a number with exactly ``places`` decimals, half to even."""
    return F.format_string("%." + str(places) + "f", F.bround(c.cast("double"), places))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def least_nonnull(a: Column, b) -> Column:
    """min(a, b) that never lets a null operand win."""
    b = b if isinstance(b, Column) else F.lit(b)
    return F.when(a.isNull(), b).when(b.isNull(), a).when(a < b, a).otherwise(b)
