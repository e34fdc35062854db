"""Lap-level views across both exports of a race: combined laps, overtakes and stint pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import has_bit
from pitwall.functions.columns import TICKS_PER_SECOND
from pitwall.operators.pits import with_stints
from pitwall.plans.tires import clean_laps, with_compound_name


def last_log_driver(log_drivers: DataFrame) -> DataFrame:
    """Each driver's last roster line in the log: race_id, driver_id, steam_id, full_name."""
    last = log_drivers.groupBy("race_id", "driver_id").agg(F.max_by(F.struct("steam_id", "full_name"), "line_no").alias("d"))
    return last.select("race_id", "driver_id", "d.steam_id", "d.full_name")


def combined_laps(lap_results: DataFrame, details: DataFrame, roster: DataFrame, events: DataFrame,
                  log_drivers: DataFrame, compounds: DataFrame) -> DataFrame:
    """One row per race, driver and lap that either export holds, with the readings of both.

    Times and positions come from the result document where it has the lap, else from the log;
    so do names. What neither file tells is null.
    """
    key = ["race_id", "driver", "lap"]
    timed = ["lap_time", "position_start", "position_end"]
    readings = ["tire_perc_start", "tire_perc_end", "fuel_perc_start", "fuel_perc_end", "hit_points_start",
                "hit_points_end", "is_inlap", "is_outlap"]
    document = lap_results.withColumnRenamed("driver_index", "driver").select(
        *key, F.struct(*timed, "own_c_flag").alias("doc"))
    log = with_compound_name(details, compounds).withColumnRenamed("driver_id", "driver").select(
        *key, F.struct(*timed, *readings, "compound_name").alias("log"))
    named = roster.select("race_id", F.col("driver_index").alias("driver"),
                          F.struct("steam_id", "name", "vehicle_name").alias("entry"))
    lines = last_log_driver(log_drivers).select("race_id", F.col("driver_id").alias("driver"),
                                                F.struct("steam_id", "full_name").alias("line"))
    tracks = events.select("race_id", "track_guid", "track_name")
    rows = document.join(log, key, "full").join(named, ["race_id", "driver"], "left").join(
        lines, ["race_id", "driver"], "left").join(tracks, "race_id", "left")
    in_doc, on_roster = F.col("doc").isNotNull(), F.col("entry").isNotNull()

    def either(present, first, second):
        return F.when(present, F.col(first)).otherwise(F.col(second))

    return rows.select(
        *key, in_doc.alias("in_json"), F.col("log").isNotNull().alias("in_log"), "track_guid", "track_name",
        either(on_roster, "entry.steam_id", "line.steam_id").alias("steam_id"),
        either(on_roster, "entry.name", "line.full_name").alias("name"), "entry.vehicle_name",
        *[either(in_doc, f"doc.{c}", f"log.{c}").alias(c) for c in timed],
        has_bit("doc.own_c_flag", 1).alias("had_collision"), has_bit("doc.own_c_flag", 2).alias("had_draft"),
        "log.compound_name", *[f"log.{c}" for c in readings])


def overtakes(checkpoint_times: DataFrame, events: DataFrame) -> DataFrame:
    """Every change of order between two drivers, at the checkpoint where it first shows.

    Two drivers are compared where both crossed the same checkpoint of the same lap; equal times
    leave their order as it was. Pairs are formed within one race only. Hotlap sessions have no
    common start and are left out.
    """
    racing = events.filter(~F.coalesce(F.col("hotlapping"), F.lit(False))).select("race_id")
    x = checkpoint_times.filter(F.col("cp_time").isNotNull()).join(racing, "race_id", "left_semi")
    side = F.struct("driver_index", "position", F.round(F.col("cp_time") * TICKS_PER_SECOND).cast("long").alias("tick"))
    point = ["race_id", "lap", "cp"]
    # Pairs come out of each point's own list, so they stay where their race is: only documents are shuffled.
    field = x.groupBy(*point).agg(F.collect_list(side).alias("field")).filter(F.size("field") > 1)
    pairs = field.select(*point, "field", F.explode("field").alias("a")).select(*point, "a", F.explode(
        F.filter("field", lambda b: (F.col("a.driver_index") < b["driver_index"]) & (F.col("a.tick") != b["tick"]))).alias("b"))
    pairs = pairs.withColumn("a_leads", F.expr("a.tick < b.tick"))
    in_order = Window.partitionBy("race_id", "a.driver_index", "b.driver_index").orderBy("lap", "cp")
    changed = pairs.withColumn("led", F.lag("a_leads").over(in_order)).filter("led <> a_leads")
    ahead, behind = F.expr("if(a_leads, a, b)"), F.expr("if(a_leads, b, a)")
    return changed.select(*point, ahead.alias("ahead"), behind.alias("behind")).select(
        *point, F.col("ahead.driver_index").alias("driver_index"), F.col("behind.driver_index").alias("passed_index"),
        ((F.col("behind.tick") - F.col("ahead.tick")) / F.lit(TICKS_PER_SECOND)).alias("gap"), F.col("ahead.position").alias("position"))


def stint_pace(details: DataFrame, log_drivers: DataFrame, compounds: DataFrame) -> DataFrame:
    """How lap time grows with tire age over the clean laps of each stint and of each account.

    ``driver_slope`` joins all stints of an account after taking each stint's own mean away, so
    cars, tracks and fuel loads do not mix with tire age.
    """
    stint = ["race_id", "driver_id", "stint"]
    first = F.min_by("tire_compound_fitted", "lap").over(Window.partitionBy(*stint))
    used = with_stints(details).withColumn("compound", first).filter(clean_laps())
    per_stint = used.groupBy(*stint, "compound").agg(
        F.count("*").alias("laps"), F.avg("lap_time").alias("mean_lap_time"),
        (F.covar_pop("lap_time", "tire_age") * F.count("*")).alias("together"), (F.var_pop("tire_age") * F.count("*")).alias("spread"))
    per_stint = with_compound_name(per_stint, compounds, "compound").join(
        last_log_driver(log_drivers).drop("full_name"), ["race_id", "driver_id"], "left")

    def slope(together, spread):
        return F.when(spread > 0, together / spread)

    accounts = per_stint.filter("steam_id <> '0'").groupBy("steam_id").agg(
        slope(F.sum("together"), F.sum("spread")).alias("driver_slope"))
    return per_stint.join(accounts, "steam_id", "left").select(
        *stint, "steam_id", "compound_name", "laps", "mean_lap_time",
        slope(F.col("together"), F.col("spread")).alias("slope"), "driver_slope")
