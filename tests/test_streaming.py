"""Streaming ingestion: batch boundaries, restarts, re-deliveries and withdrawals."""

import os
import tempfile
from pitwall.sources import race_log

A = "e/srv/2026/01/01/race_a.details.log"
B = "e/srv/2026/01/01/race_b.details.log"


def _write_parts(frames, folder):
    """Write each (name, frame) as a new file of the table folder, in order."""
    for name, df in frames:
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_live_standings_stream_equals_batch(spark, data_root):
    from pitwall import jobs
    from pitwall.operators import telemetry

    data_dir = os.path.join(data_root, "sf0.001")
    streamed = jobs.live_standings_stream(spark, data_dir)
    batch = telemetry.live_standings(jobs.telemetry_events(spark, data_dir))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_server_activity_stream_equals_batch(spark, data_root):
    from pyspark.sql import functions as F

    from pitwall import jobs
    from pitwall.sources import tables

    data_dir = os.path.join(data_root, "sf0.01")
    streamed = jobs.server_activity_stream(spark, data_dir)
    d = tables.deliveries(spark, data_dir).withColumn("window_start", F.window("landed_at", "1 hour")["start"])
    batch = d.groupBy("server", "window_start").agg(
        F.count(F.when(F.col("action") == "put", 1)).alias("puts"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("deletes"),
        F.coalesce(F.sum(F.when(F.col("action") == "put", F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("path").alias("paths"))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
