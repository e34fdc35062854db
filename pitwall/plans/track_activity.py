"""Activity of tracks over any range of days, from one small summary for each track and day.

A summary holds the number of laps, a theta sketch of the human accounts and a KLL sketch of the lap
times. Sketches of several days merge into that of all their races, so laps are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import utc_date
from pitwall.plans.careers import humans, race_starts
from pitwall.sources.versioned import new_version, read_latest, write_version

DAYS = 28
SUMMARIES = "track_days"
# Below 16,384 accounts a theta sketch is exact, above it is off by less than 2.5 % nearly always.
THETA_BITS = 14
# With this size, ranks of a KLL sketch are off by less than 1 % nearly always.
KLL_SIZE = 512


def track_days(laps: DataFrame, roster: DataFrame, events: DataFrame) -> DataFrame:
    """One summary for each track and UTC day with a race: laps, drivers and lap_times (sketches)."""
    races = events.join(race_starts(events), "race_id").where("track_guid is not null and start is not null").select(
        "race_id", "track_guid", utc_date("start").alias("day"))
    keys = ["track_guid", "day"]
    driven = races.join(laps.select("race_id", "lap_time"), "race_id").groupBy(*keys).agg(
        F.count("*").alias("laps"), F.kll_sketch_agg_double("lap_time", KLL_SIZE).alias("lap_times"))
    seen = races.join(humans(roster).select("race_id", "steam_id"), "race_id").groupBy(*keys).agg(
        F.theta_sketch_agg("steam_id", THETA_BITS).alias("drivers"))
    return races.select(*keys).distinct().join(driven, keys, "left").join(seen, keys, "left").select(
        *keys, F.coalesce("laps", F.lit(0)).alias("laps"), "drivers", "lap_times")


def renew_track_days(summaries: DataFrame, root: str, days: DataFrame | None = None) -> None:
    """Store summaries under ``root``: of all days, or in place of those stored for ``days`` only.

    ``days`` (track_guid, day) are those whose races were corrected or withdrawn since.
    """
    if days is not None:
        keys = ["track_guid", "day"]
        kept = read_latest(summaries.sparkSession, root, SUMMARIES).join(days, keys, "left_anti")
        summaries = kept.unionByName(summaries.join(days, keys, "left_semi"))
    write_version(summaries, root, SUMMARIES, new_version())


def trailing_activity(summaries: DataFrame) -> DataFrame:
    """For every track and day from its first race to its last: the four weeks that end with it.

    laps, drivers_est, returning_est (those also there in the four weeks before), and the
    median and ninth decile of lap times.
    """
    spans = summaries.groupBy("track_guid").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("track_guid", F.explode(F.sequence("first", "last")).alias("day"))
    # Each summary counts for the days whose window it lies in, and then for those whose window it lies before.
    later = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * DAYS - 1))).alias("age"))
    later = later.withColumn("day", F.date_add("day", F.col("age")))
    recent = F.col("age") < DAYS

    def merged(column: str, when: Column, merge) -> Column:
        return merge(F.when(when, F.col(column)))

    windows = later.groupBy("track_guid", "day").agg(
        F.sum(F.when(recent, F.col("laps"))).alias("laps"),
        merged("drivers", recent, lambda c: F.theta_union_agg(c, THETA_BITS)).alias("now"),
        merged("drivers", ~recent, lambda c: F.theta_union_agg(c, THETA_BITS)).alias("before"),
        merged("lap_times", recent, lambda c: F.kll_merge_agg_double(c, KLL_SIZE)).alias("lap_times"))
    timed = F.when(F.kll_sketch_get_n_double("lap_times") > 0, F.col("lap_times"))
    return calendar.join(windows, ["track_guid", "day"], "left").select(
        "track_guid", "day", F.coalesce("laps", F.lit(0)).alias("laps"),
        F.coalesce(F.theta_sketch_estimate("now"), F.lit(0)).cast("long").alias("drivers_est"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("long").alias("returning_est"),
        F.kll_sketch_get_quantile_double(timed, F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double(timed, F.lit(0.9)).alias("p90"))


def track_activity(laps: DataFrame, roster: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Summarise all days anew under ``root`` and report on every track and day from the summaries."""
    renew_track_days(track_days(laps, roster, events), root)
    return trailing_activity(read_latest(laps.sparkSession, root, SUMMARIES))
