"""What corrected re-exports changed: laps of a file's version against those of the version before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import race_id_from_path
from pitwall.operators import laps, pits
from pitwall.session import materialize
from pitwall.sources import race_log
from pitwall.sources.ledger import distinct_deliveries
from pitwall.sources.race_json import parse_files
from pitwall.sources.versioned import new_version, read_latest, write_version


def changed_versions(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose text differs from the path's previous one: delivery_id, previous_id, kind, race_id."""
    in_order = Window.partitionBy("path").orderBy("landed_at", "delivery_id")
    before = F.lag(F.struct("delivery_id", "sha256")).over(in_order)
    puts = deliveries.where("action = 'put'").dropDuplicates(["delivery_id"]).withColumn("before", before)
    return puts.where("before is not null and not (sha256 <=> before.sha256)").select(
        "delivery_id", F.col("before.delivery_id").alias("previous_id"), "kind", race_id_from_path("path").alias("race_id"))


def version_laps(contents: DataFrame, versions: DataFrame, kind: str) -> DataFrame:
    """version, driver, lap and ``row`` (all other columns) of every lap in the files of these deliveries.

    Every version is parsed as if it were a race of its own.
    """
    wanted = versions.where(F.col("kind") == kind).select(F.explode(F.array("delivery_id", "previous_id")).alias("delivery_id")).distinct()
    files = distinct_deliveries(contents.select("delivery_id", "path", "content").join(wanted, "delivery_id")).select(
        F.col("delivery_id").cast("string").alias("race_id"), "path", "content").repartition("race_id")
    if kind == "json":
        rows, driver = laps.lap_results(parse_files(files).where("is_object").select("race_id", "doc")), "driver_index"
    else:
        lines = race_log.classify_lines(race_log.log_lines(files.drop("path")))
        rows, driver = pits.lap_details(race_log.telemetry_events(lines)), "driver_id"
    return rows.select(F.col("race_id").cast("long").alias("version"), F.col(driver).alias("driver"), "lap",
                       F.struct(*[c for c in rows.columns if c not in ("race_id", driver, "lap")]).alias("row"))


def lap_changes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Laps that differ between each version and the one before, with both rows whole."""
    keys = ["delivery_id", "driver", "lap"]
    new = rows.join(versions.select("delivery_id"), rows["version"] == versions["delivery_id"]).select(*keys, F.col("row").alias("after"))
    old = rows.join(versions.select("delivery_id", "previous_id"), F.col("version") == F.col("previous_id")).select(*keys, F.col("row").alias("before"))
    names = sorted(rows.schema["row"].dataType.names)
    changed = F.array_compact(F.array(*[F.when(~F.col(f"before.{n}").eqNullSafe(F.col(f"after.{n}")), F.lit(n)) for n in names]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(changed) > 0, "changed")
    return new.join(old, keys, "full").withColumn("change", change).where("change is not null").select(
        *keys, "change", F.when(F.col("change") == "changed", changed).alias("changed_columns"), "before", "after")


def lap_corrections(race_json: DataFrame, race_log_files: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Laps that each corrected re-export added, removed or altered.

    The changes are stored whole under ``out_dir``, in a table for each kind of file: ``before`` and ``after``
    of every lap, so that they turn the old version's laps into the new one's.
    """
    spark, version = deliveries.sparkSession, new_version()
    versions = materialize(changed_versions(deliveries))
    reports = []
    for kind, contents in (("json", race_json), ("log", race_log_files)):
        own = versions.where(F.col("kind") == kind)
        write_version(lap_changes(version_laps(contents, versions, kind), own), out_dir, f"{kind}_lap_changes", version)
        reports.append(read_latest(spark, out_dir, f"{kind}_lap_changes").join(own, "delivery_id").select(
            "delivery_id", "kind", "race_id", "driver", "lap", "change", "changed_columns",
            F.col("before.lap_time").alias("lap_time_before"), F.col("after.lap_time").alias("lap_time_after")))
    return reports[0].unionByName(reports[1])
