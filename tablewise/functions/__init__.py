"""Column expressions and type classes shared by the operators."""

from tablewise.functions.expressions import (
    distinct_key,
    fixed,
    half_even,
    is_missing,
    is_present,
    least_nonnull,
    normalized_double,
    plain_number_text,
    qcol,
    row_digest,
    safe_ratio,
    value_text,
)
from tablewise.functions.types import (
    NUMERIC_KINDS,
    base_semantic_type,
    is_numeric,
    kind,
    type_name,
    type_width,
)

__all__ = [
    "NUMERIC_KINDS",
    "base_semantic_type",
    "distinct_key",
    "fixed",
    "half_even",
    "is_missing",
    "is_numeric",
    "is_present",
    "kind",
    "least_nonnull",
    "normalized_double",
    "plain_number_text",
    "qcol",
    "row_digest",
    "safe_ratio",
    "type_name",
    "type_width",
    "value_text",
]
