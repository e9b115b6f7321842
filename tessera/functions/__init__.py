"""Reusable column expressions. All are built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM."""

from tessera.functions.columns import (
    ISO_DATE_PATTERN,
    coordinate_key,
    is_valid_rating,
    numeric_text,
    parse_iso_date,
    row_fingerprint,
    safe_divide,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "coordinate_key",
    "is_valid_rating",
    "numeric_text",
    "parse_iso_date",
    "row_fingerprint",
    "safe_divide",
]
