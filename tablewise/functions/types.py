"""Column type classes used by every profiling and cleaning rule.

A column falls into exactly one kind: ``integer``, ``floating``, ``decimal``,
``boolean``, ``string``, ``datetime``, ``binary`` or ``other``.  Booleans are
never numeric.
"""

from __future__ import annotations

from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
STRING_TYPES = (T.StringType, T.CharType, T.VarcharType)

NUMERIC_KINDS = ("integer", "floating", "decimal")

# Logical bytes per non-null value of fixed-width types.
TYPE_WIDTH = {
    "tinyint": 1,
    "boolean": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, INTEGRAL_TYPES):
        return "integer"
    if isinstance(dtype, FLOATING_TYPES):
        return "floating"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    if isinstance(dtype, STRING_TYPES):
        return "string"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    if isinstance(dtype, T.BinaryType):
        return "binary"
    return "other"


def is_numeric(dtype: T.DataType) -> bool:
    return kind(dtype) in NUMERIC_KINDS


def type_name(dtype: T.DataType) -> str:
    """SQL-style upper-case type name: BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ."""
    return dtype.simpleString().upper()


def type_width(dtype: T.DataType) -> int | None:
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return TYPE_WIDTH.get(dtype.simpleString())


def base_semantic_type(dtype: T.DataType) -> str:
    """Semantic type before the cardinality test splits numeric columns."""
    k = kind(dtype)
    if k == "boolean":
        return "boolean"
    if k in NUMERIC_KINDS:
        return "numeric"
    if k == "datetime":
        return "datetime"
    if k == "string":
        return "text"
    return "unknown"
