"""Pace of human accounts on a common scale, also of those who never drove the same tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import has_bit
from pitwall.plans.careers import humans
from pitwall.plans.linear_system import conjugate_gradients
from pitwall.session import materialize
from pitwall.sources.race_log import PIT_IN, PIT_OUT


def clean_laps(laps: DataFrame, roster: DataFrame, events: DataFrame, telemetry: DataFrame, logs: DataFrame) -> DataFrame:
    """steam_id, track_guid and lap_time of human laps without contact, pit stop or standing start.

    ``logs`` lists the race_id of every race with a log: without one, pit stops are unknown.
    """
    keys = ["race_id", "driver_index"]
    pits = telemetry.where(F.col("type").isin(PIT_IN, PIT_OUT)).select(
        "race_id", F.col("driver_id").alias("driver_index"), (F.col("laps") + 1).alias("lap")).distinct()
    races = events.where("track_guid is not null").select("race_id", "track_guid").join(logs.select("race_id"), "race_id", "left_semi")
    used = laps.where((F.col("lap") > 1) & (F.col("lap_time") > 0) & ~F.coalesce(has_bit("own_c_flag", 1), F.lit(False)))
    return used.join(pits, [*keys, "lap"], "left_anti").join(humans(roster).select(*keys, "steam_id"), keys).join(races, "race_id").select(
        "steam_id", "track_guid", "lap_time")


def driver_pace(clean: DataFrame) -> DataFrame:
    """laps, tracks and pace of every account in ``clean``; a pace below 1 is faster than average.

    The logarithm of a lap time is taken for a track's effect plus a driver's, as close as squares
    get, with the sum of squared driver effects added to fix them. Tracks follow from the drivers: their
    effect is the mean of what is left. So only the drivers' effects are solved for, over one
    row for each account and track.
    """
    pairs = materialize(clean.groupBy("steam_id", "track_guid").agg(F.count("*").alias("n"), F.sum(F.log("lap_time")).alias("logs")))
    tracks = materialize(pairs.groupBy("track_guid").agg(F.sum("n").alias("all"), F.sum("logs").alias("all_logs")))
    known = pairs.join(tracks, "track_guid")
    system = known.groupBy(F.col("steam_id").alias("key")).agg(
        F.sum(F.col("logs") - F.col("n") * F.col("all_logs") / F.col("all")).alias("b"),
        (F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("all")) + 1).alias("diagonal"))

    def multiply(effects: DataFrame) -> DataFrame:
        driven = pairs.join(effects, pairs["steam_id"] == effects["key"])
        means = driven.groupBy("track_guid").agg((F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("mean"))
        return driven.join(means, "track_guid").groupBy("key").agg(
            (F.sum(F.col("n") * (F.col("p") - F.col("mean"))) + F.first("p")).alias("product"))

    effects = conjugate_gradients(system, multiply)
    counts = pairs.groupBy(F.col("steam_id").alias("key")).agg(F.sum("n").alias("laps"), F.count("*").alias("tracks"))
    return counts.join(effects, "key").select(F.col("key").alias("steam_id"), "laps", "tracks", F.exp("x").alias("pace"))
