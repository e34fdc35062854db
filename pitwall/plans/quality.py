"""Cross-checks and data-quality reporting across both file types, and name search."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from pitwall.functions import seconds


def race_reconcile(json_laps: DataFrame, log_laps: DataFrame) -> DataFrame:
    """Lap times of a race's JSON result against its log, lap by lap.

    ``json_laps`` carries lap_ticks (lap results with ticks); ``log_laps`` is lap details.
    Only races present in both are compared; the JSON driver_index is the log driver_id.
    """
    j = json_laps.select("race_id", F.col("driver_index").alias("driver"), "lap",
                         F.col("lap_ticks").alias("j_ticks"))
    g = log_laps.select("race_id", F.col("driver_id").alias("driver"), "lap",
                        (F.col("time_end") - F.col("time_start")).alias("g_ticks"))
    both = j.select("race_id").distinct().join(g.select("race_id").distinct(), "race_id")
    df = j.join(both, "race_id").join(g.join(both, "race_id"), ["race_id", "driver", "lap"], "full")
    diff = F.col("j_ticks") - F.col("g_ticks")
    return df.select("race_id", "driver", "lap", seconds("j_ticks").alias("json_lap_time"),
                     seconds("g_ticks").alias("log_lap_time"), diff.alias("diff_ticks"),
                     F.coalesce(diff == 0, F.lit(False)).alias("agree"))


def quality_report(current: DataFrame, validation: DataFrame, rejects: DataFrame, pairing: DataFrame) -> DataFrame:
    """Per upload server: current files, unreadable JSON, rejected log lines, unpaired races."""
    cur = current.select("race_id", "kind", "delivery_id", "server")
    bad = validation.filter(F.col("is_current") & (F.col("status") != "ok")).select("delivery_id").withColumn(
        "bad", F.lit(1))
    files = cur.join(bad, "delivery_id", "left").groupBy("server").agg(
        F.count(F.when(F.col("kind") == "json", 1)).alias("json_files"),
        F.count(F.when((F.col("kind") == "json") & F.col("bad").isNotNull(), 1)).alias("bad_json"),
        F.count(F.when(F.col("kind") == "log", 1)).alias("log_files"))
    log_server = cur.filter(F.col("kind") == "log").select("race_id", "server")
    rej = rejects.groupBy("race_id").agg(F.count("*").alias("n")).join(log_server, "race_id").groupBy("server").agg(
        F.sum("n").alias("rejected_lines"))
    race_server = cur.groupBy("race_id").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "json", F.col("server"))),
                   F.max(F.when(F.col("kind") == "log", F.col("server")))).alias("server"))
    inc = pairing.filter(~F.col("complete")).select("race_id").join(race_server, "race_id").groupBy("server").agg(
        F.count("*").alias("incomplete_races"))
    df = files.join(rej, "server", "left").join(inc, "server", "left")
    return df.select("server", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                 ("json_files", "bad_json", "log_files", "rejected_lines", "incomplete_races")])


def normalize_name(text: str | None) -> str | None:
    """NFKC, case folding, and runs of whitespace collapsed to one space, outer ones removed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def normalized(col):
    """Vectorized (Arrow-batched) normalize_name over a string column.

    The batch function is defined here so that it ships to the workers by value and needs no
    installed package there.
    """
    def normalize_batch(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            return None if text is None else " ".join(ud.normalize("NFKC", text).casefold().split())
        return names.map(one)

    return F.pandas_udf(normalize_batch, T.StringType())(col)


def driver_lookup(roster: DataFrame, q: str) -> DataFrame:
    """Roster rows whose normalized name contains the normalized search text."""
    needle = normalize_name(q or "")
    df = roster.filter(F.col("name").isNotNull())
    df = df.filter(F.instr(normalized(F.col("name")), F.lit(needle)) > 0) if needle else df
    return df.select("race_id", "driver_index", "steam_id", "name")
