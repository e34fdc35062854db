"""Column expressions shared by the pitwall operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from pitwall.functions.columns import (
    SPACE,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TICKS_PER_SECOND,
    ensure_array,
    has_bit,
    is_human,
    iso_utc_timestamp,
    parse_decimal,
    parse_integer,
    race_id_from_path,
    seconds,
    strip_whitespace,
    token,
    tokens,
    utc_date,
)

__all__ = [
    "SPACE",
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "TICKS_PER_SECOND", "ensure_array", "has_bit", "is_human",
    "iso_utc_timestamp", "parse_decimal", "parse_integer", "race_id_from_path", "seconds",
    "strip_whitespace", "token", "tokens", "utc_date",
]
