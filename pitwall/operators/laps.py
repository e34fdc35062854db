"""Lap times and positions rebuilt from checkpoint crossings of race documents.

All arithmetic is on integer ticks; seconds are derived last, so a true tie in ticks stays a
tie. Windows are keyed by (race_id, driver_index) or (race_id, lap) and reuse the race
partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import seconds
from pitwall.operators.results import crossings, lap_entries


def _by_driver():
    return Window.partitionBy("race_id", "driver_index")


def lap_ends(docs: DataFrame) -> DataFrame:
    """Finish-line crossings that end a lap, in ticks since the driver's first crossing.

    elapsed = tick - the driver's first timed crossing in (lap, cp) order. Crossings at elapsed 0
    are dropped; each remaining cp 0 crossing under lap n ends lap n - 1, also one whose time is
    missing: it gives a lap without times. Columns: race_id,
    driver_index, lap, elapsed, c_flag (flag of entry n, the next lap's), own_c_flag (entry
    n - 1's), start_position.
    """
    x = crossings(docs)
    first_tick = F.min_by("tick", F.when(F.col("tick").isNotNull(), F.struct("lap", "cp"))).over(_by_driver())
    x = x.withColumn("elapsed", F.col("tick") - first_tick)
    ends = x.filter((F.col("cp") == 0) & ~F.col("elapsed").eqNullSafe(F.lit(0)))
    return ends.select(
        "race_id", "driver_index",
        (F.col("lap") - 1).alias("lap"),
        "elapsed",
        F.col("lap_c_flag").alias("c_flag"),
        F.col("prev_c_flag").alias("own_c_flag"),
        "start_position",
    )


LAP_RESULT_COLUMNS = ["race_id", "driver_index", "lap", "lap_time", "c_flag", "own_c_flag", "time_start",
                      "time_end", "position_start", "position_end"]


def lap_results_ticks(docs: DataFrame) -> DataFrame:
    """lap_results plus the exact tick values: end_ticks (since the driver's first crossing)
    and lap_ticks."""
    ends = lap_ends(docs)
    in_order = _by_driver().orderBy("lap")
    at_lap = Window.partitionBy("race_id", "lap").orderBy(F.col("elapsed").asc_nulls_last())
    prev_elapsed = F.lag("elapsed", 1, 0).over(in_order)
    ranked = ends.select(
        "*",
        prev_elapsed.alias("prev_elapsed"),
        F.when(F.col("elapsed").isNotNull(), F.dense_rank().over(at_lap).cast("long")).alias("position_end"),
        (F.row_number().over(in_order) == 1).alias("is_first"),
    )
    return ranked.select(
        "race_id", "driver_index", "lap",
        seconds(F.col("elapsed") - F.col("prev_elapsed")).alias("lap_time"),
        "c_flag", "own_c_flag",
        seconds("prev_elapsed").alias("time_start"),
        seconds("elapsed").alias("time_end"),
        F.when(F.col("is_first"), F.col("start_position")).otherwise(F.lag("position_end").over(in_order)).alias("position_start"),
        "position_end",
        F.col("elapsed").alias("end_ticks"),
        (F.col("elapsed") - F.col("prev_elapsed")).alias("lap_ticks"),
    )


def lap_results(docs: DataFrame) -> DataFrame:
    """Each driver's lap time and start and end position on every completed lap.

    position_end is a dense rank of elapsed ticks within race and lap (1, 1, 2 on a tie);
    position_start is the previous lap's position_end, or the grid slot on the first row.
    """
    return lap_results_ticks(docs).select(*LAP_RESULT_COLUMNS)


def sector_splits(docs: DataFrame) -> DataFrame:
    """Sector times of completed laps, in ticks.

    A lap n is completed when entry n + 1 has a cp 0 crossing. Its boundaries are its own cp 0
    crossing, its crossings at the race's distinct sector checkpoints above 0 in ascending
    order, and the cp 0 crossing of entry n + 1. Every consecutive pair of boundaries that both
    exist gives one sector (0-based index of the pair). Columns: race_id, driver_index, lap,
    sector, sector_ticks, n_sectors (sectors per lap in this race).
    """
    laps = lap_entries(docs)
    next_line = F.col("next_line")
    cps = F.array_sort(F.array_distinct(F.filter("sectors", lambda c: c > 0)))
    laps = laps.select(
        "race_id", "driver_index", "lap",
        F.concat(
            F.array(F.get("times", F.lit(0))),
            F.transform(cps, lambda c: F.get("times", c.cast("int"))),
            F.array(next_line),
        ).alias("bounds"),
        next_line.alias("next_line"),
    ).filter(F.col("next_line").isNotNull())
    laps = laps.withColumn("n_sectors", (F.size("bounds") - 1).cast("long"))
    pairs = laps.select(
        "race_id", "driver_index", "lap", "n_sectors",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("bounds") - 1),
                                 lambda i: F.get("bounds", i) - F.get("bounds", i - 1))).alias("sector", "sector_ticks"),
    )
    return pairs.withColumn("sector", F.col("sector").cast("long"))


def sector_times(docs: DataFrame) -> DataFrame:
    """Sector times of every completed lap, in seconds."""
    return sector_splits(docs).filter(F.col("sector_ticks").isNotNull()).select(
        "race_id", "driver_index", "lap", "sector", seconds("sector_ticks").alias("sector_time"))


def theoretical_best_lap(docs: DataFrame) -> DataFrame:
    """Each driver's best full lap against the sum of their best sectors.

    best_lap only counts laps that have every sector of the race; both values are null for a
    driver without such a lap. gain = best_lap - theoretical_best.
    """
    s = sector_splits(docs)
    per_lap = s.groupBy("race_id", "driver_index", "lap").agg(
        F.count("sector_ticks").alias("n"), F.sum("sector_ticks").alias("lap_ticks"), F.first("n_sectors").alias("n_sectors"))
    best_lap = per_lap.groupBy("race_id", "driver_index").agg(
        F.min(F.when(F.col("n") == F.col("n_sectors"), F.col("lap_ticks"))).alias("best_ticks"),
        F.first("n_sectors").alias("n_sectors"))
    per_sector = s.groupBy("race_id", "driver_index", "sector").agg(F.min("sector_ticks").alias("best_sector"))
    theo = per_sector.groupBy("race_id", "driver_index").agg(
        F.count("best_sector").alias("sectors_timed"), F.sum("best_sector").alias("theo_ticks"))
    joined = best_lap.join(theo, ["race_id", "driver_index"], "left")
    theo_ticks = F.when(F.col("best_ticks").isNotNull() & (F.col("sectors_timed") == F.col("n_sectors")),
                        F.col("theo_ticks"))
    return joined.select(
        "race_id", "driver_index",
        seconds("best_ticks").alias("best_lap"),
        seconds(theo_ticks).alias("theoretical_best"),
        seconds(F.col("best_ticks") - theo_ticks).alias("gain"),
    )
