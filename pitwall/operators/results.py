"""Flat tables unnested from race documents: event header, roster, rankings, crossings.

Input is the frame of ``pitwall.sources.race_json.race_docs`` (race_id, doc, ...),
hash-partitioned by race_id; every window here is keyed by race_id and runs locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import ensure_array, has_bit, parse_integer, seconds


class _Doc:
    """Lazy access to the ``doc`` struct column (columns need an active session)."""

    def __getitem__(self, key):
        return F.col("doc")[key]


D = _Doc()


def event_summary(docs: DataFrame) -> DataFrame:
    """One header row per race; times stay in ticks."""
    players = D["players"]
    return docs.select(
        "race_id",
        D["utcStartTime"].alias("utc_start_time"),
        D["host"].alias("host"),
        D["eventType"].alias("event_type"),
        D["level"]["name"].alias("track_name"),
        D["level"]["guid"].alias("track_guid"),
        D["level"]["makerId"].alias("track_maker_id"),
        D["level"]["levelType"].alias("track_type"),
        D["finishedState"].alias("finished_state"),
        D["raceStats"]["maxLaps"].alias("max_laps"),
        D["raceStats"]["maxTimeWithoutStartTime"].alias("max_time_without_start_time"),
        D["raceStats"]["startTime"].alias("start_time"),
        D["raceStats"]["hotlapping"].alias("hotlapping"),
        F.when(players.isNull(), F.lit(0)).otherwise(F.size(players)).cast("long").alias("participants"),
    )


def driver_roster(docs: DataFrame) -> DataFrame:
    """One row per player; the array position is the driver index."""
    exploded = docs.select("race_id", F.posexplode(D["players"]).alias("driver_index", "p"))
    p = F.col("p")
    return exploded.select(
        "race_id",
        F.col("driver_index").cast("long").alias("driver_index"),
        p["player"]["localIndex"].alias("local_index"),
        p["player"]["name"].alias("name"),
        p["player"]["id"].alias("steam_id"),
        p["player"]["ai"].alias("ai"),
        p["player"]["clan"].alias("clan"),
        p["player"]["flag"].alias("flag"),
        p["vehicle"]["name"].alias("vehicle_name"),
        p["vehicle"]["guid"].alias("vehicle_guid"),
        p["startPosition"].alias("start_position"),
    )


def race_results(docs: DataFrame) -> DataFrame:
    """The game's final classification, in its own order (entry_order from 0)."""
    exploded = docs.select(
        "race_id", F.posexplode(D["raceStats"]["raceRanking"]["entries"]).alias("entry_order", "e"))
    e = F.col("e")
    return exploded.select(
        "race_id",
        F.col("entry_order").cast("long").alias("entry_order"),
        e["playerIndex"].alias("driver_index"),
        seconds(e["time"]).alias("finish_time"),
        e["lapsCompleted"].alias("laps_completed"),
        e["lastCheckpoint"].alias("last_checkpoint"),
    )


def fastest_laps(docs: DataFrame, order: str | None = None) -> DataFrame:
    """The game's fastest-lap ranking, densely ranked by time within each race.

    ``order`` names a further column for each entry's place in the document.
    """
    exploded = docs.select("race_id", F.posexplode(D["raceStats"]["lapRanking"]["entries"]).alias("entry", "e"))
    e = F.col("e")
    by_time = Window.partitionBy("race_id").orderBy(e["time"].asc_nulls_last())
    return exploded.select(
        "race_id",
        e["playerIndex"].alias("driver_index"),
        e["lap"].alias("lap"),
        seconds(e["time"]).alias("lap_time"),
        e["cFlags"].alias("c_flag"),
        has_bit(e["cFlags"], 1).alias("had_collision"),
        has_bit(e["cFlags"], 2).alias("had_draft"),
        F.dense_rank().over(by_time).cast("long").alias("position"),
        *([F.col("entry").alias(order)] if order else []),
    )


def lap_entries(docs: DataFrame) -> DataFrame:
    """One row per driver and checkpointTimes entry (a lap), before the crossings are unnested.

    Columns: race_id, driver_index, lap (from 1), lap_c_flag, times (ticks), prev_c_flag (the
    previous entry's cFlags), next_line (the next entry's cp 0 tick), sectors
    (sectorToCheckpoint, never null), start_position (the roster's, null when the index has
    no player). The neighbouring entries are read here, once per lap, so the crossing rows
    carry only scalars.
    """
    per_driver = docs.select(
        "race_id",
        ensure_array(D["raceStats"]["checkpoints"]["sectorToCheckpoint"], "bigint").alias("sectors"),
        D["players"].alias("players"),
        F.posexplode(D["raceStats"]["playerStats"]).alias("driver_index", "ps"),
    )
    per_lap = per_driver.select(
        "race_id", "sectors",
        F.col("driver_index").cast("long").alias("driver_index"),
        F.get("players", F.col("driver_index"))["startPosition"].alias("start_position"),
        F.col("ps")["checkpointTimes"].alias("entries"),
        F.posexplode(F.col("ps")["checkpointTimes"]).alias("lap0", "entry"),
    )
    return per_lap.select(
        "race_id", "driver_index", "sectors", "start_position",
        (F.col("lap0") + 1).cast("long").alias("lap"),
        F.col("entry")["cFlags"].alias("lap_c_flag"),
        F.transform(F.col("entry")["times"], parse_integer).alias("times"),
        F.get("entries", F.col("lap0") - 1)["cFlags"].alias("prev_c_flag"),
        parse_integer(F.get(F.get("entries", F.col("lap0") + 1)["times"], F.lit(0))).alias("next_line"),
    )


def crossings(docs: DataFrame) -> DataFrame:
    """One row per checkpoint crossing: race_id, driver_index, lap, lap_c_flag, cp, tick, ...

    ``tick`` is the raw session clock. Also carries sectors, prev_c_flag and start_position.
    """
    entries = lap_entries(docs)
    return entries.select(
        "race_id", "driver_index", "lap", "lap_c_flag", "sectors", "prev_c_flag", "start_position",
        F.posexplode("times").alias("cp", "tick"),
    ).withColumn("cp", F.col("cp").cast("long"))


def checkpoint_times(docs: DataFrame) -> DataFrame:
    """Every crossing, with sector marks and a dense rank at each lap and checkpoint."""
    x = crossings(docs)
    at_checkpoint = Window.partitionBy("race_id", "lap", "cp").orderBy(F.col("tick").asc_nulls_last())
    return x.select(
        "race_id", "driver_index", "lap", "lap_c_flag", "cp",
        F.coalesce(F.array_contains("sectors", F.col("cp")), F.lit(False)).alias("is_sector"),
        seconds("tick").alias("cp_time"),
        F.dense_rank().over(at_checkpoint).cast("long").alias("position"),
    )
