"""Tire, fuel and pit analytics from the pit-aware lap table of race logs.

A log race takes its track from the JSON result of the same race_id (races without one are
skipped) and its compound names from its own tire section. The joins are on race_id (plus
the compound) and reuse the race partitioning of both inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.pits import with_stints


def clean_laps():
    """Racing laps: not the opening lap, not an in-lap or out-lap."""
    return (F.col("lap") > 1) & ~F.col("is_inlap") & ~F.col("is_outlap")


def with_track(details: DataFrame, events: DataFrame) -> DataFrame:
    """Lap details with the race's track_guid; races without one are dropped."""
    return details.join(events.select("race_id", "track_guid").filter(F.col("track_guid").isNotNull()), "race_id")


def with_compound_name(details: DataFrame, compounds: DataFrame, compound_col: str = "tire_compound_fitted") -> DataFrame:
    """Add compound_name, the race's name for the given compound index (null if unknown)."""
    names = compounds.select("race_id", F.col("compound").alias(compound_col), F.col("name").alias("compound_name"))
    return details.join(names, ["race_id", compound_col], "left")


def lap_stats_rollup(details: DataFrame, events: DataFrame, compounds: DataFrame) -> DataFrame:
    """Lap-time totals per track and compound, per track, and overall (a ROLLUP)."""
    df = with_compound_name(with_track(details, events), compounds)
    agg = df.rollup("track_guid", "compound_name").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("laps"), F.avg("lap_time").alias("mean_lap_time"), F.min("lap_time").alias("min_lap_time"),
        F.count(F.when(F.col("is_inlap"), 1)).alias("inlaps"))
    level = F.when(F.col("gid") == 0, "track_compound").when(F.col("gid") == 1, "track").otherwise("all")
    return agg.select(level.alias("level"), "track_guid", "compound_name", "laps", "mean_lap_time", "min_lap_time",
                      "inlaps")


def compound_performance(details: DataFrame, events: DataFrame, compounds: DataFrame) -> DataFrame:
    """Pace and wear per track and compound over clean racing laps."""
    df = with_compound_name(with_track(details.filter(clean_laps()), events), compounds)
    return df.groupBy("track_guid", "compound_name").agg(
        F.count("*").alias("laps"), F.avg("lap_time").alias("mean_lap_time"),
        F.avg("tire_used").alias("mean_tire_used"),
        F.avg(F.col("tire_perc_start") - F.col("tire_perc_end")).alias("mean_wear_pct"))


def tire_degradation(details: DataFrame, events: DataFrame, compounds: DataFrame) -> DataFrame:
    """Least-squares growth of lap time per lap of tire age, per track and compound.

    tire_age counts laps from the start of the row's stint (1 on its first lap); the compound
    is the one fitted at the stint's start.
    """
    st = with_stints(details)
    st = st.join(st.groupBy("race_id", "driver_id", "stint").agg(
        F.min_by("tire_compound_fitted", "lap").alias("stint_compound")), ["race_id", "driver_id", "stint"])
    df = with_compound_name(with_track(st.filter(clean_laps()), events), compounds, "stint_compound")
    x, y = F.col("tire_age").cast("double"), F.col("lap_time")
    per = df.groupBy("track_guid", "compound_name").agg(
        F.count("*").alias("points"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count_distinct("tire_age").alias("ages"))
    two = F.col("ages") >= 2
    return per.select("track_guid", "compound_name", "points", F.when(two, F.col("slope")).alias("slope"),
                      F.when(two, F.col("intercept")).alias("intercept"))


def fuel_per_lap(details: DataFrame, events: DataFrame, max_fuel: DataFrame) -> DataFrame:
    """Share of the tank used per clean lap on each track (races with a known tank size)."""
    tank = max_fuel.filter(F.col("max_fuel") > 0).select("race_id")
    df = with_track(details.filter(clean_laps()), events).join(tank, "race_id")
    used = F.col("fuel_perc_start") - F.col("fuel_perc_end")
    return df.groupBy("track_guid").agg(F.count("*").alias("laps"), F.avg(used).alias("mean_fuel_pct"),
                                        F.max(used).alias("max_fuel_pct"))


def pit_lane_loss(details: DataFrame, events: DataFrame) -> DataFrame:
    """Time a stop costs per track: in-lap + out-lap against two normal laps."""
    df = with_track(details, events)
    per = df.groupBy("track_guid").agg(
        F.count(F.when(F.col("is_inlap"), 1)).alias("inlaps"),
        F.count(F.when(F.col("is_outlap"), 1)).alias("outlaps"),
        F.avg(F.when(clean_laps(), F.col("lap_time"))).alias("normal_mean"),
        F.avg(F.when(F.col("is_inlap"), F.col("lap_time"))).alias("inlap_mean"),
        F.avg(F.when(F.col("is_outlap"), F.col("lap_time"))).alias("outlap_mean"))
    per = per.filter((F.col("inlaps") > 0) | (F.col("outlaps") > 0))
    return per.select("track_guid", "inlaps", "outlaps", "normal_mean", "inlap_mean", "outlap_mean",
                      (F.col("inlap_mean") + F.col("outlap_mean") - 2 * F.col("normal_mean")).alias("pit_loss"))


def lap_consistency(details: DataFrame) -> DataFrame:
    """Spread of each driver's clean lap times within a race."""
    df = details.filter(clean_laps())
    per = df.groupBy("race_id", "driver_id").agg(
        F.count("*").alias("laps"), F.avg("lap_time").alias("mean_lap_time"),
        F.stddev_samp("lap_time").alias("stddev_lap_time"), F.min("lap_time").alias("best_lap_time"))
    return per.select("race_id", "driver_id", "laps", "mean_lap_time", "stddev_lap_time",
                      (F.col("stddev_lap_time") / F.col("mean_lap_time")).alias("cv"), "best_lap_time")


def pit_strategies(race_results: DataFrame, events: DataFrame, stints: DataFrame, compounds: DataFrame) -> DataFrame:
    """Finishers by track, race distance and order of tire compounds: how many, wins and relative time.

    relative_time is a finish time over the smallest one among the race's finishers.
    """
    named = stints.join(compounds.select("race_id", "compound", "name"), ["race_id", "compound"], "left")
    stint = F.struct("stint", F.coalesce("name", F.lit("?")).alias("name"))
    plans = named.groupBy("race_id", F.col("driver_id").alias("driver_index")).agg(F.array_sort(F.collect_list(stint)).alias("stints"))
    races = events.where("track_guid is not null and max_laps is not null and not coalesce(hotlapping, false)")
    finished = race_results.join(races.select("race_id", "track_guid", "max_laps"), "race_id").where(
        "laps_completed >= max_laps and finish_time > 0")
    used = finished.groupBy("race_id", "driver_index", "track_guid", "max_laps").agg(
        F.min("entry_order").alias("entry_order"), F.min_by("finish_time", "entry_order").alias("finish_time")).join(plans, ["race_id", "driver_index"])
    relative = F.col("finish_time") / F.min("finish_time").over(Window.partitionBy("race_id"))
    strategy = F.array_join(F.transform("stints", lambda s: s["name"]), " > ")
    used = used.select("*", relative.alias("relative_time"), strategy.alias("strategy"), (F.size("stints") - 1).alias("stops"))
    return used.groupBy("track_guid", "max_laps", "strategy").agg(
        F.first("stops").cast("long").alias("stops"), F.count("*").alias("drivers"), F.count_if(F.col("entry_order") == 0).alias("wins"),
        F.avg("relative_time").alias("mean_relative_time"), F.min("relative_time").alias("best_relative_time"))
