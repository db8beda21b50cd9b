"""Column-level helpers. Every function takes and returns `Column`s, so callers keep
their expressions inside Spark's generated code."""

from salesmart.functions.text import (
    clean_currency,
    extract_numeric,
    integer_text,
    null_if_token,
    parse_verbose_date,
    sales_order_key,
    strip_space,
)

__all__ = [
    "clean_currency",
    "extract_numeric",
    "integer_text",
    "null_if_token",
    "parse_verbose_date",
    "sales_order_key",
    "strip_space",
]
