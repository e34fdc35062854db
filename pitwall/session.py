"""Spark session settings that the pitwall plans are tuned for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on for speed, never for correctness.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones, and turn a
    # sort-merge join into a broadcast join only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables are hash-partitioned by race_id once; joins on (race_id, ...) may then reuse that
    # partitioning instead of shuffling both sides again. A race is one file, so the
    # partitions cannot be skewed by a hot race.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # All timestamps are UTC.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings keep their cluster value
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    The cluster's ``spark.checkpoint.dir`` wins. Only a local session without one gets a fresh
    private folder; on a cluster the executors would not share it, so that is an error.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's working tables, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "pitwall-work", name + "-" + os.urandom(6).hex())


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again, where the cluster names a checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "pitwall-" + name)


def shared(df):
    """Keep an intermediate that several branches of one plan read, computed once.

    Persisted in memory with spill to disk. Unlike a checkpoint, a cached plan keeps its
    hash partitioning (by race_id), so the windows and joins reading it need no shuffle; a
    lost executor's blocks are recomputed from lineage. The caller must unpersist it before it
    returns: a later plan over the same folder would otherwise read the old rows.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def materialize(df, key: str | None = None):
    """Compute a table once and cut its lineage with a reliable checkpoint.

    The rows are written to the cluster's checkpoint folder. A checkpoint forgets the
    partitioning, so ``key`` re-partitions the result when consumers group by it.
    """
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    return out.repartition(key) if key else out
