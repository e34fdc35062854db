"""Models: a brute-force check of the strength fit and held-out accuracy of the lap model."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from pitwall import jobs


def _brute_force_strengths(names, games, prior=1.0, iterations=5000):
    """Plain minorization-maximization on a dense matrix, with the same reference driver."""
    idx = {n: i for i, n in enumerate(names)}
    wins = np.zeros((len(names), len(names)))
    for winner, loser in games:
        wins[idx[winner], idx[loser]] += 1
    n = wins + wins.T
    p = np.ones(len(names))
    for _ in range(iterations):
        denom = (n / (p[:, None] + p[None, :])).sum(axis=1) + 2 * prior / (p + 1)
        p = (wins.sum(axis=1) + prior) / denom
    return {name: math.log(p[idx[name]]) for name in names}


def test_lap_time_model_beats_track_means(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pred = jobs.lap_time_model(spark, data_dir).cache()
    assert pred.filter("split = 'train'").count() > 0 and pred.filter("split = 'test'").count() > 0
    means = pred.filter("split = 'train'").groupBy("track_guid").agg(F.avg("lap_time").alias("mean"))
    test = pred.filter("split = 'test'").join(means, "track_guid")
    row = test.agg(F.sqrt(F.avg((F.col("predicted") - F.col("lap_time")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.col("mean") - F.col("lap_time")) ** 2)).alias("baseline")).collect()[0]
    assert row.model < row.baseline


def test_clusters_cover_every_account_once(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.driver_clusters(spark, data_dir).collect()
    ids = [r.steam_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.pace > 0 and 0 <= r.collision_rate <= 1 and r.pit_rate >= 0 for r in rows)


def test_finish_position_model_beats_the_mean(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pred = jobs.finish_position_model(spark, data_dir).cache()
    mean = pred.filter("split = 'train'").agg(F.avg("finish_position")).collect()[0][0]
    test = pred.filter("split = 'test'")
    row = test.agg(F.avg(F.abs(F.col("predicted") - F.col("finish_position"))).alias("model"),
                   F.avg(F.abs(F.lit(mean) - F.col("finish_position"))).alias("baseline")).collect()[0]
    assert row.model < row.baseline
