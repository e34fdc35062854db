"""Access to the landing tables, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = ("race_json", "race_log", "deliveries")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _delivered_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of delivered files, with a number for the place of each row as ``listed_at``.

    It only has to tell the listings of one delivery apart.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return read_table(spark, data_dir, name).select("*", place.alias("listed_at"))


def race_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered race JSON files: delivery_id, path, server, landed_at, content, listed_at."""
    return _delivered_files(spark, data_dir, "race_json")


def race_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered race log files: delivery_id, path, server, landed_at, content, listed_at."""
    return _delivered_files(spark, data_dir, "race_log")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing ledger: one row per put or delete of a path."""
    return read_table(spark, data_dir, "deliveries")
