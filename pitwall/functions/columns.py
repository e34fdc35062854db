"""Column helpers: time units, path keys, whitespace, strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race clocks count ticks, 10,000 per second.
TICKS_PER_SECOND = 10000.0

# White space of any script, as Unicode has it, and the four ASCII separators.
SPACE = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# An integer token is an optional sign and digits only ("1.5" is not an integer).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal token: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds(ticks) -> Column:
    """Integer ticks to double seconds; divide last so that ties in ticks stay ties."""
    return _col(ticks) / F.lit(TICKS_PER_SECOND)


def race_id_from_path(path) -> Column:
    """A race's key: its export path without the ``.json`` or ``.details.log`` suffix.

    Both files of one race share this stem; keeping the directories avoids collisions
    between servers.
    """
    return F.regexp_replace(_col(path), r"(\.details\.log|\.json)$", "")


def strip_whitespace(text) -> Column:
    """Remove surrounding whitespace (spaces, tabs, carriage returns, no-break spaces, ...)."""
    return F.regexp_replace(_col(text), rf"^[{SPACE}]+|[{SPACE}]+\z", "")


def tokens(stripped) -> Column:
    """Split an already stripped line on runs of whitespace."""
    return F.split(_col(stripped), f"[{SPACE}]+")


def token(toks, i: int) -> Column:
    """The i-th token (0-based), null when the line is shorter."""
    return F.get(_col(toks), F.lit(i))


def parse_integer(text) -> Column:
    """Strict integer parse: null unless the text is a sign and digits that fit a long."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_decimal(text) -> Column:
    """Strict decimal parse: null unless the text is a plain decimal number."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def iso_utc_timestamp(text) -> Column:
    """Read an ISO-8601 date and time (``2026-10-21T02:10:37Z``), in UTC if it names no zone; else null."""
    c = _col(text)
    zoned = F.when(c.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"), F.try_to_timestamp(zoned))


def has_bit(flags, bit: int) -> Column:
    """True when the bit value is set in a flag word (null flags give null)."""
    return (_col(flags).bitwiseAND(F.lit(bit))) != 0


def ensure_array(arr, element_type: str) -> Column:
    """Replace a missing array by an empty one."""
    return F.coalesce(_col(arr), F.array().cast(f"array<{element_type}>"))


def is_human(steam_id, ai) -> Column:
    """A human roster entry: a real account id (AI drivers share the id "0") and ai not true."""
    sid = _col(steam_id)
    return sid.isNotNull() & (sid != F.lit("0")) & ~F.coalesce(_col(ai), F.lit(False))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
