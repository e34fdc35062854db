"""Pit events charged to laps, the pit-aware lap table, stops and stints.

A pit event is judged against the window of lap ``laps + 1`` of its driver: it happened
before the finish line when it is nearer the lap's end than its start. The two events of a
stop are judged independently. PitIn replaces the target lap's end readings (an in-lap);
PitOut replaces its start readings (an out-lap). The latest event by (time, seq) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.telemetry import is_boundary, lap_windows
from pitwall.sources.race_log import PIT_IN, PIT_OUT

OK, OPEN_LAP, LAP_ZERO = "ok", "open_lap", "lap_zero"

# Readings a pit event carries onto its target lap: (telemetry column, lap column stem).
PIT_READINGS = (("tire_wear", "tire_wear"), ("tire_percentage", "tire_perc"), ("fuel", "fuel"),
                ("fuel_percentage", "fuel_perc"), ("hit_points", "hit_points"))


def pit_assignments(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Every PitIn/PitOut with its side of the line, target lap and status, plus readings."""
    pits = events.filter(F.col("type").isin(PIT_IN, PIT_OUT)).alias("p")
    w = windows.select("race_id", "driver_id", "lap", F.col("time_start").alias("w_start"),
                       F.col("time_end").alias("w_end")).alias("w")
    j = pits.join(
        w,
        (F.col("p.race_id") == F.col("w.race_id")) & (F.col("p.driver_id") == F.col("w.driver_id"))
        & (F.col("w.lap") == F.col("p.laps") + 1),
        "left",
    )
    window_ok = F.col("w_end").isNotNull()
    before = (F.col("w_end") - F.col("p.time")) < (F.col("p.time") - F.col("w_start"))
    target = (F.col("p.laps") + F.when(before, 1).otherwise(0)
              + F.when(F.col("p.type") == PIT_OUT, 1).otherwise(0))
    status = F.when(~window_ok, F.lit(OPEN_LAP)).when(target == 0, F.lit(LAP_ZERO)).otherwise(F.lit(OK))
    return j.select(
        F.col("p.race_id").alias("race_id"), "p.seq", F.col("p.driver_id").alias("driver_id"), "p.type", "p.time",
        "p.laps",
        F.when(window_ok, before).alias("before_line"),
        F.when(window_ok & (target != 0), target).alias("target_lap"),
        status.alias("status"),
        "p.tire_compound", *[F.col("p." + c) for c, _ in PIT_READINGS],
    )


PIT_ASSIGNMENT_COLUMNS = ["race_id", "seq", "driver_id", "type", "time", "laps", "before_line", "target_lap", "status"]


def pit_lap_assignment(events: DataFrame) -> DataFrame:
    """Which lap every pit event is charged to; events on open laps or lap 0 are set aside."""
    return pit_assignments(events, lap_windows(events)).select(*PIT_ASSIGNMENT_COLUMNS)


LAP_DETAIL_COLUMNS = [
    "race_id", "driver_id", "lap", "time_start", "time_end", "tire_compound_start", "tire_compound_fitted",
    "tire_wear_start", "tire_wear_end", "tire_perc_start", "tire_perc_end", "fuel_used_start", "fuel_used_end",
    "fuel_perc_start", "fuel_perc_end", "hit_points_start", "hit_points_end", "is_inlap", "is_outlap",
    "tire_perc_avg", "fuel_perc_avg", "hit_points_avg", "fuel_used", "tire_used", "lap_time",
    "position_start", "position_end",
]


def lap_details(events: DataFrame) -> DataFrame:
    """Pit-aware lap table: per driver and completed lap, times, readings, in/out laps, positions.

    Times stay in ticks except lap_time (seconds). fuel_used_start/end hold fuel *left*, as
    the established column names have it. position_end is a competition rank of time_end
    within the lap (1, 1, 3); position_start is the grid slot on lap 1, else the previous
    row's position_end. One grouping by lap counter holds all that a lap needs of the events, so
    they are read once.
    """
    at = F.struct("time", "seq")
    readings = [c for c, _ in PIT_READINGS]
    pit = F.struct("time", "seq", "tire_compound", *readings)
    counted = events.groupBy("race_id", "driver_id", "laps").agg(
        F.max_by(pit, F.when(is_boundary(), at)).alias("start"),
        F.collect_list(F.when(F.col("type") == PIT_IN, pit)).alias("ins"),
        F.collect_list(F.when(F.col("type") == PIT_OUT, pit)).alias("outs"),
        F.max(F.when(F.col("type") == "Start", F.col("seq") + 1)).alias("slot"))
    by_driver = Window.partitionBy("race_id", "driver_id")
    in_order = by_driver.orderBy("laps")

    def of_counter(column: str, step: int):
        """``column`` of the driver's row whose counter is ``step`` away, null if there is none."""
        return F.when(F.lead("laps", step).over(in_order) == F.col("laps") + step, F.lead(column, step).over(in_order))

    start = F.col("start")
    counted = counted.select("*", of_counter("start", 1).alias("end"), F.max("slot").over(by_driver).alias("grid"))
    later = F.struct(F.col("end.time"), F.col("end.seq")) > F.struct(start["time"], start["seq"])
    end = F.when(start.isNotNull() & later, F.col("end"))

    def latest(column: str, before_line: bool):
        """The latest of a lap's pit events on one side of the finish line; none while the lap is open."""
        near_end = lambda p: (F.col("end.time") - p["time"]) < (p["time"] - start["time"])
        return F.array_max(F.filter(column, lambda p: near_end(p) if before_line else ~near_end(p)))

    sides = counted.withColumn("end", end).select(
        "*", latest("ins", True).alias("in_before"), latest("ins", False).alias("in_after"),
        latest("outs", True).alias("out_before"), latest("outs", False).alias("out_after"))
    # A stop after the line still ends the lap before; leaving the pits before the line starts the next one.
    laps = sides.select(
        "race_id", "driver_id", (F.col("laps") + 1).alias("lap"), "start", "end", "grid",
        F.greatest("in_before", of_counter("in_after", 1)).alias("pin"),
        F.greatest("out_after", of_counter("out_before", -1)).alias("pout"),
    ).filter(F.col("end").isNotNull())
    pin, pout, end = F.col("pin"), F.col("pout"), F.col("end")
    cols = []
    for reading, stem in PIT_READINGS:
        stem = "fuel_used" if stem == "fuel" else stem
        cols += [F.when(pout.isNotNull(), pout[reading]).otherwise(start[reading]).alias(stem + "_start"),
                 F.when(pin.isNotNull(), pin[reading]).otherwise(end[reading]).alias(stem + "_end")]
    laps = laps.select(
        "race_id", "driver_id", "lap", "grid", start["time"].alias("time_start"), end["time"].alias("time_end"),
        start["tire_compound"].alias("tire_compound_start"),
        F.when(pout.isNotNull(), pout["tire_compound"]).otherwise(start["tire_compound"]).alias("tire_compound_fitted"),
        *cols, pin.isNotNull().alias("is_inlap"), pout.isNotNull().alias("is_outlap"))
    at_lap = Window.partitionBy("race_id", "lap").orderBy("time_end")
    in_order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    laps = laps.withColumn("position_end", F.rank().over(at_lap).cast("long"))
    return laps.select(
        *LAP_DETAIL_COLUMNS[:19],
        ((F.col("tire_perc_start") + F.col("tire_perc_end")) / 2).alias("tire_perc_avg"),
        ((F.col("fuel_perc_start") + F.col("fuel_perc_end")) / 2).alias("fuel_perc_avg"),
        ((F.col("hit_points_start") + F.col("hit_points_end")) / 2.0).alias("hit_points_avg"),
        (F.col("fuel_used_start") - F.col("fuel_used_end")).alias("fuel_used"),
        (F.col("tire_wear_end") - F.col("tire_wear_start")).alias("tire_used"),
        ((F.col("time_end") - F.col("time_start")) / F.lit(10000.0)).alias("lap_time"),
        F.when(F.col("lap") == 1, F.col("grid")).otherwise(F.lag("position_end").over(in_order)).alias("position_start"),
        "position_end",
    )


def pit_stops(events: DataFrame) -> DataFrame:
    """Each PitIn paired with the driver's next pit event when that is a PitOut."""
    pits = events.filter(F.col("type").isin(PIT_IN, PIT_OUT))
    nxt = F.lead(F.struct("type", "seq", "time", "fuel", "tire_compound", "tire_wear", "hit_points")).over(
        Window.partitionBy("race_id", "driver_id").orderBy("time", "seq"))
    df = pits.select("*", nxt.alias("n")).filter(F.col("type") == PIT_IN)
    out = F.when(F.col("n.type") == PIT_OUT, F.col("n"))
    return df.select(
        "race_id", "driver_id",
        F.col("seq").alias("pit_in_seq"), F.col("time").alias("time_in"),
        out["seq"].alias("pit_out_seq"), out["time"].alias("time_out"),
        ((out["time"] - F.col("time")) / F.lit(10000.0)).alias("stop_time"),
        (out["fuel"] - F.col("fuel")).alias("fuel_added"),
        F.col("tire_compound").alias("compound_in"), out["tire_compound"].alias("compound_out"),
        F.col("tire_wear").alias("wear_in"), out["tire_wear"].alias("wear_out"),
        F.col("hit_points").alias("hp_in"), out["hit_points"].alias("hp_out"),
    )


def with_stints(details: DataFrame) -> DataFrame:
    """Number each driver's stints: a stint starts at the first row and at every out-lap."""
    in_order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    first = F.row_number().over(in_order) == 1
    starts = F.when(first | F.col("is_outlap"), 1).otherwise(0)
    df = details.withColumn("stint_start", starts)
    df = df.withColumn("stint", F.sum("stint_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    stint_w = Window.partitionBy("race_id", "driver_id", "stint")
    return df.withColumn("tire_age", F.col("lap") - F.min("lap").over(stint_w) + 1)


def stint_summary(details: DataFrame) -> DataFrame:
    """One row per stint: laps, compound fitted, mean pace, tire and fuel used."""
    df = with_stints(details)
    return df.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").cast("long").alias("laps"),
        F.min_by("tire_compound_fitted", "lap").alias("compound"),
        F.avg("lap_time").alias("mean_lap_time"),
        F.sum("tire_used").alias("tire_used"), F.sum("fuel_used").alias("fuel_used"),
    )
