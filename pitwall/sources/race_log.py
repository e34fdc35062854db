"""Race logs: sectioned text files parsed into typed tables, with a rejects table.

A log has a players section (``PlayerCount``), an optional tire compound section
(``TireCompoundCount``), an optional ``MaxFuel`` header line and an ``Events`` section.
Each file is one row; it is split into numbered lines after the rows are hash-partitioned
by race_id, so the line windows, per-race aggregates and lookups that follow never shuffle
lines. One malformed line is sent to the rejects table; it never fails the race or the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import SPACE, parse_decimal, parse_integer, strip_whitespace, token, tokens
from pitwall.sources.ledger import by_race, current_contents

PLAYERS, TIRES, EVENTS, MAX_FUEL = "players", "tires", "events", "max_fuel"
TOO_FEW_TOKENS, BAD_NUMBER = "too_few_tokens", "bad_number"

# Lap boundaries are every event type except the two pit-box events.
PIT_IN, PIT_OUT = "PitIn", "PitOut"


def _starts(prefix: str):
    """Case-sensitive prefix test on the stripped line."""
    return F.col("text").startswith(prefix)


def log_files(race_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current log files (race_id, path, delivery_id, server, landed_at, content) by race."""
    return by_race(current_contents(race_log, deliveries, "log"), race_log)


def log_lines(files: DataFrame, ending: str | None = None) -> DataFrame:
    """Split files into numbered lines (from 1) in file order.

    Lines end at a line feed; a trailing carriage return is removed and a final line feed
    does not start another line. Extra columns of ``files`` other than content are kept.
    ``ending`` names a further column for the carriage return that was removed, if any.
    """
    parts = F.split(F.col("content"), "\n", -1)
    kept = F.when(F.col("content").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    keep = [c for c in files.columns if c != "content"]
    lines = files.select(*keep, F.posexplode(kept).alias("pos", "raw"))
    return lines.select(*keep, (F.col("pos") + 1).cast("long").alias("line_no"),
                        F.regexp_replace("raw", "\r\\z", "").alias("line"),
                        *([F.regexp_extract("raw", "\r\\z", 0).alias(ending)] if ending else []))


# Typed views of the tokens, parsed once per line: (column, token index, parser).
_TYPED_TOKENS = (
    ("i0", 0, parse_integer), ("i2", 2, parse_integer), ("i3", 3, parse_integer),
    ("i6", 6, parse_integer), ("i7", 7, parse_integer),
    ("d1", 1, parse_decimal), ("d2", 2, parse_decimal), ("d3", 3, parse_decimal),
    ("d4", 4, parse_decimal), ("d5", 5, parse_decimal),
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every line with its section and, when malformed, a reject reason.

    Columns added: text (stripped), toks, n (token count), typed tokens i0, i2, i3, i6, i7
    (integers) and d1 to d5 (decimals), section (players, tires, events, max_fuel or null for
    lines that give no row) and reason (null for accepted lines). Markers are case-sensitive
    prefix tests on the stripped text. Before the first ``Events`` line, ``PlayerCount`` and
    ``TireCompoundCount`` switch the section and ``MaxFuel`` lines carry the tank size; after
    it every line is an event except further ``Events`` lines.

    The tokens are parsed once, below the section windows: filters on the section or the
    reason cannot be pushed beneath a window, so the parsing is never repeated per use.
    """
    df = lines.withColumn("text", strip_whitespace("line")).withColumn("toks", tokens("text"))
    df = df.select("*", F.size("toks").alias("n"),
                   *[parse(token("toks", i)).alias(name) for name, i, parse in _TYPED_TOKENS])
    whole_file = Window.partitionBy("race_id")
    so_far = Window.partitionBy("race_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    header_switch = F.when(_starts("PlayerCount"), F.lit(PLAYERS)).when(_starts("TireCompoundCount"), F.lit(TIRES))
    df = df.select(
        "*",
        F.min(F.when(_starts("Events"), F.col("line_no"))).over(whole_file).alias("events_at"),
        F.last(header_switch, ignorenulls=True).over(so_far).alias("header_section"),
    )
    in_header = F.col("events_at").isNull() | (F.col("line_no") < F.col("events_at"))
    skipped = (F.col("text") == "") | _starts("#")
    is_marker = _starts("PlayerCount") | _starts("TireCompoundCount")
    section = (
        F.when(skipped, F.lit(None))
        .when(in_header & is_marker, F.lit(None))
        .when(in_header & _starts("MaxFuel"), F.lit(MAX_FUEL))
        .when(in_header, F.col("header_section"))
        .when(_starts("Events"), F.lit(None))
        .otherwise(F.lit(EVENTS))
    )
    df = df.withColumn("section", section)
    n = F.col("n")

    def missing(*names):
        out = F.lit(False)
        for name in names:
            out = out | F.col(name).isNull()
        return out

    s = F.col("section")
    reason = (
        F.when(s.isin(PLAYERS, TIRES) & (n < 4), F.lit(TOO_FEW_TOKENS))
        .when((s == PLAYERS) & missing("i0"), F.lit(BAD_NUMBER))
        .when((s == TIRES) & missing("i0", "d2", "d3"), F.lit(BAD_NUMBER))
        .when((s == EVENTS) & (n < 8), F.lit(TOO_FEW_TOKENS))
        .when((s == EVENTS) & missing("i0", "i2", "i3", "d4", "d5", "i6", "i7"), F.lit(BAD_NUMBER))
        .when((s == MAX_FUEL) & (n >= 2) & missing("d1"), F.lit(BAD_NUMBER))
    )
    return df.withColumn("reason", reason)


def log_sections(classified: DataFrame) -> DataFrame:
    """Meaningful lines with their section: race_id, line_no, section, line (stripped)."""
    return classified.filter(F.col("section").isin(PLAYERS, TIRES, EVENTS)).select(
        "race_id", "line_no", "section", F.col("text").alias("line"))


def log_rejects(classified: DataFrame) -> DataFrame:
    """Malformed lines: race_id, line_no, section, reason, line (stripped)."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "race_id", "line_no", "section", "reason", F.col("text").alias("line"))


def _accepted(classified: DataFrame, section: str) -> DataFrame:
    return classified.filter((F.col("section") == section) & F.col("reason").isNull())


def log_drivers(classified: DataFrame) -> DataFrame:
    """The players section as a roster.

    team is token 4 when it starts with ``[`` (and name is the rest of the line), else ''
    and name is token 4 alone (the first name, kept for compatibility). full_name is the whole
    text after the team id with a leading bracketed clan tag removed.
    """
    df = _accepted(classified, PLAYERS)
    tok4 = token("toks", 3)
    tagged = tok4.startswith("[")
    word = f"[^{SPACE}]+[{SPACE}]+"
    after_tok4 = F.regexp_extract("text", f"(?s)^(?:{word}){{4}}(.*)$", 1)
    after_tok3 = F.regexp_extract("text", f"(?s)^(?:{word}){{3}}(.*)$", 1)
    full = strip_whitespace(F.regexp_replace(after_tok3, r"^\[[^\]]*\]", ""))
    return df.select(
        "race_id", "line_no",
        F.col("i0").alias("driver_id"),
        token("toks", 1).alias("steam_id"),
        F.when(tagged, tok4).otherwise(F.lit("")).alias("team"),
        F.when(tagged, F.when(after_tok4 != "", after_tok4)).otherwise(tok4).alias("name"),
        F.when(full != "", full).alias("full_name"),
    )


def log_compounds(classified: DataFrame, order: str | None = None) -> DataFrame:
    """Tire compounds per declared index; the last line for an index wins.

    ``order`` names a further column for the number of that line.
    """
    df = _accepted(classified, TIRES).select(
        "race_id", "line_no",
        F.col("i0").alias("compound"),
        F.struct(token("toks", 1).alias("name"), F.col("d2").alias("max_wear"),
                 F.col("d3").alias("max_performance")).alias("c"),
    )
    last = df.groupBy("race_id", "compound").agg(F.max_by("c", "line_no").alias("c"), F.max("line_no").alias("line_no"))
    return last.select("race_id", "compound", "c.name", "c.max_wear", "c.max_performance",
                       *([F.col("line_no").alias(order)] if order else []))


def log_max_fuel(classified: DataFrame) -> DataFrame:
    """Tank size per log file: the last valued ``MaxFuel`` header line, else null.

    fuel_divisor is max_fuel when positive, else 1.0 (fuel percentages then read fuel * 100).
    Every file has at least one line, so grouping its lines yields one row per file.
    """
    valued = (F.col("section") == MAX_FUEL) & F.col("reason").isNull() & (F.col("n") >= 2)
    per_race = classified.groupBy("race_id").agg(
        F.max_by(F.when(valued, F.col("d1")), F.when(valued, F.col("line_no"))).alias("max_fuel"))
    return per_race.select("race_id", "max_fuel", _fuel_divisor(F.col("max_fuel")).alias("fuel_divisor"))


def _fuel_divisor(max_fuel):
    return F.when(max_fuel > 0, max_fuel).otherwise(F.lit(1.0))


def raw_events(classified: DataFrame) -> DataFrame:
    """Accepted event lines typed, with seq = 0-based position among them in file order.

    Each event also gets its compound's max_wear and the race's fuel_divisor. Both lookups
    are windows over the race's own lines (tire lines and event lines share the window
    partition of their compound index), so no join and no second pass over the lines.
    """
    is_event = (F.col("section") == EVENTS) & F.col("reason").isNull()
    is_tire = (F.col("section") == TIRES) & F.col("reason").isNull()
    valued_fuel = (F.col("section") == MAX_FUEL) & F.col("reason").isNull() & (F.col("n") >= 2)
    compound_key = F.when(is_tire, F.col("i0")).when(is_event, F.col("i6"))
    df = classified.filter(is_event | is_tire | valued_fuel).withColumn("compound_key", compound_key)
    per_compound = Window.partitionBy("race_id", "compound_key")
    per_race = Window.partitionBy("race_id")
    df = df.select(
        "*",
        F.max_by(F.when(is_tire, F.col("d2")), F.when(is_tire, F.col("line_no"))).over(per_compound).alias("max_wear"),
        F.max_by(F.when(valued_fuel, F.col("d1")), F.when(valued_fuel, F.col("line_no"))).over(per_race).alias("max_fuel"),
    ).filter(is_event)
    in_file = Window.partitionBy("race_id").orderBy("line_no")
    return df.select(
        "race_id",
        (F.row_number().over(in_file) - 1).cast("long").alias("seq"),
        "line_no",
        F.col("i0").alias("time"),
        token("toks", 1).alias("type"),
        F.col("i2").alias("driver_id"),
        F.col("i3").alias("laps"),
        F.col("d4").alias("fuel"),
        F.col("d5").alias("tire_wear"),
        F.col("compound_key").alias("tire_compound"),
        F.col("i7").alias("hit_points"),
        "max_wear",
        _fuel_divisor(F.col("max_fuel")).alias("fuel_divisor"),
    )


TELEMETRY_COLUMNS = ["race_id", "seq", "line_no", "time", "type", "driver_id", "laps", "fuel", "tire_wear",
                     "tire_compound", "hit_points", "max_wear", "tire_percentage", "fuel_percentage", "health",
                     "event_order"]


def telemetry_events(classified: DataFrame) -> DataFrame:
    """Typed telemetry with tire and fuel percentages, health and a stable time order.

    tire_percentage = 100 - tire_wear / max_wear * 100 (null without a usable max_wear, not
    clamped); fuel_percentage = fuel / fuel_divisor * 100; event_order ranks (time, seq).
    """
    ev = raw_events(classified)
    usable_wear = F.when(F.col("max_wear") != 0, F.col("max_wear"))
    by_time = Window.partitionBy("race_id").orderBy("time", "seq")
    return ev.select(
        "race_id", "seq", "line_no", "time", "type", "driver_id", "laps", "fuel", "tire_wear",
        "tire_compound", "hit_points", "max_wear",
        (F.lit(100.0) - F.col("tire_wear") / usable_wear * F.lit(100.0)).alias("tire_percentage"),
        (F.col("fuel") / F.col("fuel_divisor") * F.lit(100.0)).alias("fuel_percentage"),
        (F.col("hit_points") / F.lit(100.0)).alias("health"),
        F.row_number().over(by_time).cast("long").alias("event_order"),
    )


def validate_race_log(classified: DataFrame) -> DataFrame:
    """Per current log file: sections found and lines accepted or rejected in each."""
    before_events = F.col("events_at").isNull() | (F.col("line_no") < F.col("events_at"))
    ok = F.col("reason").isNull()
    per_race = classified.groupBy("race_id").agg(
        F.max(before_events & _starts("PlayerCount")).alias("has_players"),
        F.max(before_events & _starts("TireCompoundCount")).alias("has_tires"),
        F.max(F.col("events_at").isNotNull()).alias("has_events"),
        F.count(F.when((F.col("section") == PLAYERS) & ok, 1)).alias("player_lines"),
        F.count(F.when((F.col("section") == TIRES) & ok, 1)).alias("compound_lines"),
        F.count(F.when((F.col("section") == EVENTS) & ok, 1)).alias("event_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
    )
    return per_race.select(
        "race_id", "has_players", "has_tires", "has_events",
        *[F.col(c).cast("long").alias(c) for c in ("player_lines", "compound_lines", "event_lines", "rejected_lines")],
    )
