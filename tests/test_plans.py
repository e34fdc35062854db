"""Physical plan checks: the per-race partitioning is reused and no slow operators appear."""

import os
import re

import pytest

from pitwall import jobs
from pitwall.sources import ledger, race_json

PER_RACE = ["lap_results", "checkpoint_times", "sector_times", "lap_details", "telemetry_events", "lap_windows",
            "pit_stops", "gap_to_leader", "laps_led"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", PER_RACE + ["driver_career", "track_leaderboard", "head_to_head", "quality_report"])
def test_no_cartesian_or_row_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_log_lines_are_partitioned_by_race_once(spark, data_dir):
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from pitwall.sources import race_log, tables

        files = race_log.log_files(tables.race_log(spark, data_dir), tables.deliveries(spark, data_dir))
        events = race_log.telemetry_events(race_log.classify_lines(race_log.log_lines(files)))
        plan = _plan(events)
        # the exchanges are: ledger per path, contents per delivery, the join, and race_id once
        assert plan.count("Exchange hashpartitioning(race_id") == 1
        assert "Exchange rangepartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lap_windows_reuse_the_race_partitioning(spark, data_dir):
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("lap_results", "checkpoint_times", "sector_times"):
            plan = _plan(getattr(jobs, name)(spark, data_dir))
            after_race = plan.split("Exchange hashpartitioning(race_id")[0]
            assert plan.count("Exchange hashpartitioning(race_id") == 1
            assert "Exchange" not in after_race
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", [
    "lap_details", "lap_results",
    "race_reconcile",
    "fuel_per_lap",
    "combined_laps",
    "tire_degradation",
    "stint_pace",
    "position_changes",
    "telemetry_events",
    "pit_strategies",
    "stint_summary",
    "lap_windows",
    "pit_lap_assignment",
    "compound_performance",
    "lap_stats_rollup",
    "pit_lane_loss",
])
def test_race_partitions_grow_with_the_text(spark, data_dir, monkeypatch, name):
    """More text gives more tasks of the same size, not larger ones."""
    monkeypatch.setattr(ledger, "TEXT_PER_TASK", 20_000)
    parts = re.findall(r"hashpartitioning\(race_id#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(getattr(jobs, name)(spark, data_dir)))
    assert parts and min(map(int, parts)) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_overtakes_shuffle_no_pairs(spark, data_dir):
    """Races are spread once; crossings and pairs of drivers stay with their race."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = _plan(jobs.overtakes(spark, data_dir))
        assert "hashpartitioning(race_id" in plan and not re.search(r"hashpartitioning\(race_id#\d+L?, [a-z_]", plan)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_documents_are_parsed_once(spark):
    files = spark.createDataFrame([("r", "{}")], "race_id string, content string")
    kept = race_json.parse_files(files).filter("is_object").select("race_id", "doc.players")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(players,ArrayType(StructType(StructField(player,") == 1
