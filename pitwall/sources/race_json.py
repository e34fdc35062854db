"""Race result documents (nested JSON) parsed with a declared schema.

Parsing keeps partial results: a field that is missing or holds another JSON type becomes
null without losing the rest of the document, and string fields take any scalar as its JSON
text (``host`` is sometimes a number). A text that is not one JSON object is marked invalid
and quarantined by the callers; it never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import parse_integer
from pitwall.sources.ledger import by_race, current_contents, distinct_deliveries, latest_delivery_per_path

L, S, B = T.LongType(), T.StringType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER = _struct(("localIndex", L), ("name", S), ("id", S), ("ai", B), ("clan", S), ("flag", S))
VEHICLE = _struct(("name", S), ("guid", S))
RACE_ENTRY = _struct(("playerIndex", L), ("time", L), ("lapsCompleted", L), ("lastCheckpoint", L))
LAP_ENTRY = _struct(("playerIndex", L), ("lap", L), ("time", L), ("cFlags", L))
# Crossing times are read as text, so that one that is no integer does not empty its whole array.
LAP_CROSSINGS = _struct(("cFlags", L), ("times", T.ArrayType(S)))
PLAYER_STATS = _struct(("startTime", L), ("lapsToFinish", L),
                       ("checkpointTimes", T.ArrayType(LAP_CROSSINGS)))

CORRUPT = "_corrupt_record"

RACE_DOC_SCHEMA = _struct(
    ("utcStartTime", S), ("host", S), ("eventType", S), ("finishedState", S),
    ("level", _struct(("name", S), ("guid", S), ("makerId", S), ("levelType", S))),
    ("players", T.ArrayType(_struct(("player", PLAYER), ("vehicle", VEHICLE), ("startPosition", L)))),
    ("raceStats", _struct(
        ("maxLaps", L), ("maxTimeWithoutStartTime", L), ("startTime", L), ("hotlapping", B),
        ("raceRanking", _struct(("entries", T.ArrayType(RACE_ENTRY)))),
        ("lapRanking", _struct(("entries", T.ArrayType(LAP_ENTRY)))),
        ("checkpoints", _struct(("checkpointToSector", T.ArrayType(L)),
                                ("sectorToCheckpoint", T.ArrayType(L)))),
        ("playerStats", T.ArrayType(PLAYER_STATS)),
    )),
    (CORRUPT, S),
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def without_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(text, "^\ufeff", "")


def _elements_as_text(kind: T.DataType) -> T.DataType:
    """The same type, with the elements of all arrays as JSON text."""
    if isinstance(kind, T.StructType):
        return _struct(*[(f.name, _elements_as_text(f.dataType)) for f in kind])
    return T.ArrayType(S) if isinstance(kind, T.ArrayType) else kind


def _elements_typed(c: Column, kind: T.DataType) -> Column:
    """Read the elements that ``_elements_as_text`` left as text, each by itself."""
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_elements_typed(c[f.name], f.dataType).alias(f.name) for f in kind]))
    if not isinstance(kind, T.ArrayType) or kind.elementType == S:
        return c
    inner = kind.elementType
    if inner == L:
        return F.transform(c, parse_integer)
    return F.transform(c, lambda e: _elements_typed(F.from_json(e, _elements_as_text(inner)), inner))


def parse_document(text: Column) -> Column:
    """The document as a typed struct (see RACE_DOC_SCHEMA).

    The parser drops a whole array for one element of another type. Documents that it flags are
    therefore read again element by element; an element of another type is null and keeps its place.
    """
    return F.get(_parsed_once(text), F.lit(0))


def _parsed_once(text: Column) -> Column:
    """An array with just the typed document. The parsed text is its element first, so checking and keeping it parse it only once."""
    plain = without_bom(text)
    again = F.from_json(plain, _elements_as_text(RACE_DOC_SCHEMA), _PARSE_OPTIONS)
    return F.transform(F.array(F.from_json(plain, RACE_DOC_SCHEMA, _PARSE_OPTIONS)), lambda doc: F.when(
        doc[CORRUPT].isNull(), doc).otherwise(_elements_typed(again, RACE_DOC_SCHEMA)))


def is_json_object(doc: Column, text: Column) -> Column:
    """True when the text is one JSON object.

    A document that matched the schema cleanly needs no second look; only texts flagged by
    the parser (syntax errors, or merely a value of an unexpected type) are re-read with
    ``json_object_keys``, which is null for anything but a well-formed object.
    """
    plain = without_bom(text)
    # The parser stops after the first object. More text ends in no brace, or begins a second
    # object; inside one, "} {" only occurs in strings, and those few texts are read as an array.
    alone = plain.rlike(r"\}\s*\z") & (~plain.rlike(r"\}\s*\{") | (
        F.size(F.from_json(F.concat(F.lit("["), plain, F.lit("]")), T.ArrayType(S), {"mode": "PERMISSIVE"})) == 1))
    return doc.isNotNull() & alone & (doc[CORRUPT].isNull() | F.json_object_keys(plain).isNotNull())


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``doc`` (typed struct) and ``is_object`` to rows that carry ``content``.

    The document comes out of a generator, as filters on it cannot move below one and parse again.
    """
    parsed = files.select("*", F.explode_outer(_parsed_once(F.col("content"))).alias("doc"))
    return parsed.withColumn("is_object", is_json_object(F.col("doc"), F.col("content")))


def race_docs(race_json: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current race documents that parse as one JSON object, one row per race.

    Columns: race_id, path, delivery_id, server, landed_at, doc. The result is
    hash-partitioned by race_id so that every per-race operator downstream runs without a
    further shuffle.
    """
    files = current_contents(race_json, deliveries, "json")
    parsed = parse_files(files).filter("is_object")
    return by_race(parsed.select("race_id", "path", "delivery_id", "server", "landed_at", "doc"), race_json)


def quarantined_files(race_json: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current JSON files that are not one JSON object: race_id, path, delivery_id, reason."""
    files = current_contents(race_json, deliveries, "json")
    return parse_files(files).filter(~F.col("is_object")).select(
        "race_id", "path", "delivery_id", "server", F.lit("unparsable").alias("reason"))


def _is_array_present(c: Column) -> Column:
    return c.isNotNull()


def validate_race_json(race_json: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Readability and required structure of every delivered JSON file.

    One row per distinct delivery: delivery_id, path, is_current, status, players. status is
    'unparsable' (not one JSON object), 'missing_fields' (players, raceStats.raceRanking.entries
    or raceStats.playerStats absent or not an array) or 'ok'; players is the roster length when
    ok.
    """
    parsed = parse_files(race_json.select("delivery_id", "path", "content"))
    doc = F.col("doc")
    has_fields = (_is_array_present(doc["players"])
                  & _is_array_present(doc["raceStats"]["raceRanking"]["entries"])
                  & _is_array_present(doc["raceStats"]["playerStats"]))
    status = (F.when(~F.col("is_object"), "unparsable")
              .when(~has_fields, "missing_fields").otherwise("ok"))
    latest = latest_delivery_per_path(deliveries)
    out = distinct_deliveries(parsed.select("delivery_id", "path", status.alias("status"),
                                            F.size(doc["players"]).alias("n_players")))
    out = out.join(latest, "path", "left")
    return out.select(
        "delivery_id", "path",
        F.coalesce(F.col("latest_delivery_id") == F.col("delivery_id"), F.lit(False)).alias("is_current"),
        "status",
        F.when(F.col("status") == "ok", F.col("n_players").cast("long")).alias("players"),
    )
