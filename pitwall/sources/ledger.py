"""The landing ledger: which version of each exported file is current.

A path may be put several times (re-deliveries, corrected re-exports) and later deleted. Its
current version is its latest ledger row by ``landed_at``, then the larger ``delivery_id``;
if that row is a delete, the path is gone. Every per-path result here is an aggregation with
map-side partial aggregation, so a path delivered very many times costs no more than one
partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import race_id_from_path

# Bytes of race files whose rows one task holds at a time.
TEXT_PER_TASK = 4 << 20


def _is_put():
    return F.col("action") == F.lit("put")


def _latest(*cols: str):
    """The ledger row with the largest (landed_at, delivery_id), as a struct."""
    return F.max_by(F.struct(*cols), F.struct("landed_at", "delivery_id"))


def current_exports(deliveries: DataFrame) -> DataFrame:
    """One row per path whose current delivery is a put.

    Columns: path, kind, race_id, delivery_id, landed_at, sha256, puts, first_landed_at, server.
    ``puts`` counts every put of the path; ``first_landed_at`` is its earliest put.
    """
    per_path = deliveries.groupBy("path").agg(
        _latest("delivery_id", "kind", "action", "landed_at", "sha256", "server").alias("cur"),
        F.count(F.when(_is_put(), 1)).alias("puts"),
        F.min(F.when(_is_put(), F.col("landed_at"))).alias("first_landed_at"),
    )
    return per_path.filter(F.col("cur.action") == "put").select(
        "path",
        F.col("cur.kind").alias("kind"),
        race_id_from_path("path").alias("race_id"),
        F.col("cur.delivery_id").alias("delivery_id"),
        F.col("cur.landed_at").alias("landed_at"),
        F.col("cur.sha256").alias("sha256"),
        F.col("puts").cast("long").alias("puts"),
        "first_landed_at",
        F.col("cur.server").alias("server"),
    )


CURRENT_EXPORTS_COLUMNS = ["path", "kind", "race_id", "delivery_id", "landed_at", "sha256", "puts",
                           "first_landed_at"]


def latest_delivery_per_path(deliveries: DataFrame) -> DataFrame:
    """path -> delivery_id of its latest ledger row, whatever the action."""
    return deliveries.groupBy("path").agg(_latest("delivery_id").alias("cur")).select(
        "path", F.col("cur.delivery_id").alias("latest_delivery_id"))


def distinct_deliveries(contents: DataFrame) -> DataFrame:
    """Collapse repeated listings of one delivery (identical rows) to one row.

    A grouping rather than a window: the partial aggregation drops copies on the map side,
    so a delivery listed many times never lands whole in one task.
    """
    return contents.dropDuplicates(["delivery_id"])


def current_contents(contents: DataFrame, deliveries: DataFrame, kind: str) -> DataFrame:
    """The current version of each file of one kind (``json`` or ``log``), with its text.

    Where ``contents`` says in ``listed_at`` where each row is stored, one row of each current
    delivery is chosen from the small columns alone, and texts are joined to that choice without
    being sorted or grouped. Other tables are collapsed by delivery after the join.

    Columns: race_id, path, delivery_id, server, landed_at, content.
    """
    current = current_exports(deliveries).filter(F.col("kind") == kind).select(
        "delivery_id", "race_id", "path", "server", "landed_at")
    if "listed_at" in contents.columns:
        listings = contents.groupBy("delivery_id").agg(F.min("listed_at").alias("listed_at"))
        chosen = listings.join(current, "delivery_id").hint("shuffle_hash")
        files = contents.select("delivery_id", "listed_at", "content").join(chosen, ["delivery_id", "listed_at"])
    else:
        files = distinct_deliveries(contents.select("delivery_id", "content").join(current, "delivery_id"))
    return files.select("race_id", "path", "delivery_id", "server", "landed_at", "content")


def by_race(files: DataFrame, contents: DataFrame) -> DataFrame:
    """``files`` by race_id, in as many partitions as the text of ``contents`` needs for small tasks.

    A task sorts all lines or crossings of its races, which take up many times the text they come from.
    A fixed number of partitions would let that memory grow with the input.
    """
    size = contents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    return files.repartition(size // TEXT_PER_TASK + 2, "race_id")


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Paths put two or more times, telling exact repeats from changed re-exports.

    distinct_contents counts the distinct content hashes among the puts; deleted says the
    path's latest row is a delete.
    """
    per_path = deliveries.groupBy("path").agg(
        _latest("action", "kind").alias("cur"),
        F.first(F.when(_is_put(), F.col("kind")), ignorenulls=True).alias("put_kind"),
        F.count(F.when(_is_put(), 1)).alias("puts"),
        F.count_distinct(F.when(_is_put(), F.col("sha256"))).alias("distinct_contents"),
        F.min(F.when(_is_put(), F.col("landed_at"))).alias("first_landed_at"),
        F.max(F.when(_is_put(), F.col("landed_at"))).alias("last_landed_at"),
    )
    return per_path.filter(F.col("puts") >= 2).select(
        "path",
        F.coalesce("put_kind", "cur.kind").alias("kind"),
        F.col("puts").cast("long").alias("puts"),
        F.col("distinct_contents").cast("long").alias("distinct_contents"),
        (F.col("cur.action") == "delete").alias("deleted"),
        "first_landed_at",
        "last_landed_at",
    )


def race_pairing(deliveries: DataFrame) -> DataFrame:
    """Match each race's current JSON result and log by their shared stem."""
    cur = current_exports(deliveries)
    per_race = cur.groupBy("race_id").agg(
        F.max_by(F.struct("delivery_id", "landed_at"),
                 F.when(F.col("kind") == "json", F.struct("landed_at", "delivery_id"))).alias("j"),
        F.max_by(F.struct("delivery_id", "landed_at"),
                 F.when(F.col("kind") == "log", F.struct("landed_at", "delivery_id"))).alias("l"),
    )
    return per_race.select(
        "race_id",
        F.col("j.delivery_id").alias("json_delivery_id"),
        F.col("l.delivery_id").alias("log_delivery_id"),
        F.col("j.landed_at").alias("json_landed_at"),
        F.col("l.landed_at").alias("log_landed_at"),
        (F.col("j").isNotNull() & F.col("l").isNotNull()).alias("complete"),
    )


# Reference SQL (DuckDB) for the ledger queries, over views named after the tables.
CURRENT_EXPORTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), puts AS (
  SELECT path, count(*) AS puts, min(landed_at) AS first_landed_at
  FROM deliveries WHERE action = 'put' GROUP BY path
)
SELECT r.path, r.kind,
       regexp_replace(r.path, '(\\.details\\.log|\\.json)$', '') AS race_id,
       r.delivery_id, r.landed_at, r.sha256, p.puts, p.first_landed_at
FROM ranked r JOIN puts p USING (path)
WHERE r.rn = 1 AND r.action = 'put'
"""

REDELIVERED_FILES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
)
SELECT path,
       min(kind) FILTER (WHERE action = 'put') AS kind,
       count(*) FILTER (WHERE action = 'put') AS puts,
       count(DISTINCT sha256) FILTER (WHERE action = 'put') AS distinct_contents,
       bool_or(rn = 1 AND action = 'delete') AS deleted,
       min(landed_at) FILTER (WHERE action = 'put') AS first_landed_at,
       max(landed_at) FILTER (WHERE action = 'put') AS last_landed_at
FROM ranked GROUP BY path
HAVING count(*) FILTER (WHERE action = 'put') >= 2
"""

RACE_PAIRING_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), cur AS (
  SELECT regexp_replace(path, '(\\.details\\.log|\\.json)$', '') AS race_id, kind, delivery_id, landed_at
  FROM ranked WHERE rn = 1 AND action = 'put'
)
SELECT race_id,
       max(delivery_id) FILTER (WHERE kind = 'json') AS json_delivery_id,
       max(delivery_id) FILTER (WHERE kind = 'log') AS log_delivery_id,
       max(landed_at) FILTER (WHERE kind = 'json') AS json_landed_at,
       max(landed_at) FILTER (WHERE kind = 'log') AS log_landed_at,
       count(*) FILTER (WHERE kind = 'json') > 0 AND count(*) FILTER (WHERE kind = 'log') > 0 AS complete
FROM cur GROUP BY race_id
"""
