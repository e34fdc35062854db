"""Laps rebuilt from log telemetry: grid, best lap, lap windows and damage.

Input is ``pitwall.sources.race_log.telemetry_events``. Event order within a race is
(time, seq): seq is the file order among accepted event lines and breaks time ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.race_log import PIT_IN, PIT_OUT

# Fallback best lap, in ticks, for a race where no driver has two Lap events.
BEST_LAP_FALLBACK_TICKS = 200000

READINGS = ("tire_compound", "tire_wear", "tire_percentage", "fuel", "fuel_percentage", "hit_points")


def _by_driver_in_time():
    return Window.partitionBy("race_id", "driver_id").orderBy("time", "seq")


def is_boundary():
    """Lap boundaries are every event that is not a pit-box event."""
    return ~F.col("type").isin(PIT_IN, PIT_OUT)


def start_grid(events: DataFrame) -> DataFrame:
    """Grid slot = 1 + seq of the driver's last Start event.

    seq counts every accepted event, so an event between Start lines leaves a gap.
    """
    return (events.filter(F.col("type") == "Start")
            .groupBy("race_id", "driver_id")
            .agg((F.max("seq") + 1).cast("long").alias("start_position")))


def best_lap_time(races: DataFrame, events: DataFrame) -> DataFrame:
    """Per log file, the smallest gap between one driver's consecutive Lap events.

    ``races`` lists every log file's race_id, so files without Lap events get the fallback.

    Only Lap events count, so the opening and finishing laps never do; a repeated Lap line
    gives a gap of 0, which counts.
    """
    laps = events.filter(F.col("type") == "Lap")
    gaps = laps.select("race_id", (F.col("time") - F.lag("time").over(_by_driver_in_time())).alias("gap"))
    best = gaps.groupBy("race_id").agg(F.min("gap").alias("best"))
    out = races.select("race_id").join(best, "race_id", "left")
    ticks = F.coalesce(F.col("best"), F.lit(BEST_LAP_FALLBACK_TICKS)).cast("long")
    return out.select("race_id", ticks.alias("best_lap_ticks"), (ticks / F.lit(10000.0)).alias("best_lap_time"))


def lap_windows(events: DataFrame) -> DataFrame:
    """Each driver's laps from boundary events, before pit corrections.

    Per driver and lap counter k the latest boundary by (time, seq) is kept; it opens lap
    k + 1. Lap n is closed by the kept boundary with counter n when that one is later; its
    end readings come from there. Otherwise (or across a gap in counters) the lap is open
    and its end columns are null.
    """
    b = events.filter(is_boundary())
    kept = b.groupBy("race_id", "driver_id", "laps").agg(
        F.max_by(F.struct("time", "seq", *READINGS), F.struct("time", "seq")).alias("b"))
    in_lap_order = Window.partitionBy("race_id", "driver_id").orderBy("laps")
    kept = kept.select("race_id", "driver_id", "laps", "b", F.lead("laps").over(in_lap_order).alias("next_laps"),
                       F.lead("b").over(in_lap_order).alias("nb"))
    start, end = F.col("b"), F.col("nb")
    closed = ((F.col("next_laps") == F.col("laps") + 1)
              & ((end["time"] > start["time"]) | ((end["time"] == start["time"]) & (end["seq"] > start["seq"]))))

    def at_end(field):
        return F.when(closed, end[field])

    return kept.select(
        "race_id", "driver_id",
        (F.col("laps") + 1).alias("lap"),
        start["time"].alias("time_start"),
        at_end("time").alias("time_end"),
        start["tire_compound"].alias("tire_compound"),
        start["tire_wear"].alias("tire_wear_start"), at_end("tire_wear").alias("tire_wear_end"),
        start["tire_percentage"].alias("tire_perc_start"), at_end("tire_percentage").alias("tire_perc_end"),
        start["fuel"].alias("fuel_start"), at_end("fuel").alias("fuel_end"),
        start["fuel_percentage"].alias("fuel_perc_start"), at_end("fuel_percentage").alias("fuel_perc_end"),
        start["hit_points"].alias("hit_points_start"), at_end("hit_points").alias("hit_points_end"),
    )


def damage_events(events: DataFrame) -> DataFrame:
    """Every loss of hit points between consecutive events of one driver."""
    prev = F.lag("hit_points").over(_by_driver_in_time())
    df = events.select("race_id", "driver_id", "seq", "time", "laps", prev.alias("hp_before"),
                       F.col("hit_points").alias("hp_after"))
    df = df.filter(F.col("hp_after") < F.col("hp_before"))
    return df.select("race_id", "driver_id", "seq", "time", "laps", "hp_before", "hp_after",
                     (F.col("hp_before") - F.col("hp_after")).alias("damage"),
                     (F.col("hp_after") / F.lit(100.0)).alias("health_after"))


def live_standings(events: DataFrame) -> DataFrame:
    """Standings from boundary events: most laps first, then who reached that count first.

    laps = the driver's largest counter; at_time = time of the earliest boundary carrying it;
    position = 1 + drivers with more laps, or equal laps and a smaller at_time.
    """
    b = events.filter(is_boundary())
    per_driver = b.groupBy("race_id", "driver_id").agg(
        F.max_by(F.struct("laps", (-F.col("time")).alias("neg_time"), (-F.col("seq")).alias("neg_seq")),
                 F.struct("laps", (-F.col("time")), (-F.col("seq")))).alias("m"))
    per_driver = per_driver.select("race_id", "driver_id", F.col("m.laps").alias("laps"),
                                   (-F.col("m.neg_time")).alias("at_time"))
    order = Window.partitionBy("race_id").orderBy(F.col("laps").desc(), F.col("at_time").asc())
    return per_driver.select("race_id", "driver_id", "laps", "at_time",
                             F.rank().over(order).cast("long").alias("position"))
