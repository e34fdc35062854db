"""Export pipelines: current race files to flat tables, with quarantine and rejects.

Each pipeline parses the current files once, materializes that per-race intermediate, and
writes every output table as a new committed version (see ``pitwall.sources.versioned``), so
a rerun on the same input leaves the same tables and never duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import laps, pits, results
from pitwall.session import shared
from pitwall.sources import race_log
from pitwall.sources.ledger import current_contents
from pitwall.sources.race_json import parse_files
from pitwall.sources.versioned import new_version, read_latest, write_version

JSON_TABLES = ("event_summary", "driver_roster", "race_results", "fastest_laps", "checkpoint_times", "lap_results")
LOG_TABLES = ("lap_details", "log_drivers", "log_compounds", "log_rejects")


def _size0(arr):
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("long")


def json_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The six flat tables of parsed race documents."""
    return {
        "event_summary": results.event_summary(docs),
        "driver_roster": results.driver_roster(docs),
        "race_results": results.race_results(docs),
        "fastest_laps": results.fastest_laps(docs),
        "checkpoint_times": results.checkpoint_times(docs),
        "lap_results": laps.lap_results(docs),
    }


def quarantined(parsed: DataFrame) -> DataFrame:
    """The parsed files that are not one JSON object, with the reason."""
    return parsed.filter(~F.col("is_object")).drop("doc", "is_object").withColumn("reason", F.lit("not one JSON object"))


def json_counts(docs: DataFrame, lap_results: DataFrame) -> DataFrame:
    """Rows written per race and table (0 where a part of the document is absent)."""
    d = F.col("doc")
    zero = F.lit(0).cast("long")

    def total(arr, size_of):
        return F.coalesce(F.aggregate(F.transform(arr, size_of), zero, lambda a, b: a + F.coalesce(b, zero)), zero)

    crossings = total(d["raceStats"]["playerStats"],
                      lambda ps: total(ps["checkpointTimes"], lambda e: _size0(e["times"])))
    per_race = docs.select(
        "race_id",
        _size0(d["players"]).alias("drivers"),
        _size0(d["raceStats"]["raceRanking"]["entries"]).alias("result_entries"),
        _size0(d["raceStats"]["lapRanking"]["entries"]).alias("fastest_lap_entries"),
        crossings.alias("checkpoint_rows"),
    )
    lap_rows = lap_results.groupBy("race_id").agg(F.count("*").alias("lap_rows"))
    return per_race.join(lap_rows, "race_id", "left").select(
        "race_id", "drivers", "result_entries", "fastest_lap_entries", "checkpoint_rows",
        F.coalesce(F.col("lap_rows"), F.lit(0)).cast("long").alias("lap_rows"))


def export_race_json(race_json: DataFrame, deliveries: DataFrame, out_dir: str,
                     version: str | None = None) -> DataFrame:
    """Write the six JSON tables and the quarantine for the current JSON files.

    Returns the per-race row counts, computed from the written lap table.
    """
    spark = race_json.sparkSession
    version = version or new_version()
    files = current_contents(race_json, deliveries, "json")
    parsed = shared(parse_files(files).select(
        "race_id", "path", "delivery_id", "server", "doc", "is_object").repartition("race_id"))
    docs = parsed.filter("is_object")
    write_version(quarantined(parsed), out_dir, "quarantine", version)
    for name, df in json_tables(docs).items():
        write_version(df.sortWithinPartitions("race_id"), out_dir, name, version)
    parsed.unpersist()
    return json_counts(docs, read_latest(spark, out_dir, "lap_results"))


def write_checks(checks: DataFrame, out_dir: str, version: str | None = None) -> DataFrame:
    """Write file checks, and apart from them the files that failed; returns the written checks."""
    spark, version = checks.sparkSession, version or new_version()
    write_version(checks, out_dir, "checks", version)
    written = read_latest(spark, out_dir, "checks")
    write_version(written.filter("status <> 'ok'").select("delivery_id", "path", F.col("status").alias("reason")),
                  out_dir, "quarantine", version)
    return written


def log_tables(classified: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Lap details, roster, compounds and rejects of parsed log lines."""
    return {
        "lap_details": pits.lap_details(events),
        "log_drivers": race_log.log_drivers(classified),
        "log_compounds": race_log.log_compounds(classified),
        "log_rejects": race_log.log_rejects(classified),
    }


def log_counts(classified: DataFrame, written: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """Rows per current log file and table; a file with no usable line gets zeros."""
    races = classified.select("race_id").distinct()

    def count(df, name):
        return df.groupBy("race_id").agg(F.count("*").alias(name))

    out = (races.join(count(written["log_drivers"], "drivers"), "race_id", "left")
           .join(count(written["log_compounds"], "compounds"), "race_id", "left")
           .join(count(events, "events"), "race_id", "left")
           .join(count(written["log_rejects"], "rejected_lines"), "race_id", "left")
           .join(count(written["lap_details"], "lap_rows"), "race_id", "left"))
    return out.select("race_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("drivers", "compounds", "events", "rejected_lines", "lap_rows")])


def export_race_log(race_log_df: DataFrame, deliveries: DataFrame, out_dir: str,
                    version: str | None = None) -> DataFrame:
    """Write lap details, roster, compounds and rejects for the current log files.

    Returns the per-file row counts, computed from the written tables.
    """
    spark = race_log_df.sparkSession
    version = version or new_version()
    files = race_log.log_files(race_log_df, deliveries)
    classified = shared(race_log.classify_lines(race_log.log_lines(files)))
    events = shared(race_log.telemetry_events(classified))
    for name, df in log_tables(classified, events).items():
        write_version(df.sortWithinPartitions("race_id"), out_dir, name, version)
    events.unpersist()
    classified.unpersist()
    written = {name: read_latest(spark, out_dir, name) for name in LOG_TABLES}
    return log_counts(classified, written, events)
