"""Spark plans against independent DuckDB statements over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from pitwall import jobs
from pitwall.operators import reference_sql
from pitwall.plans import reference_sql as plan_sql
from pitwall.sources import ledger
from pitwall.sources import reference_sql as log_sql

CASES = {
    "current_exports": ledger.CURRENT_EXPORTS_SQL,
    "redelivered_files": ledger.REDELIVERED_FILES_SQL,
    "race_pairing": ledger.RACE_PAIRING_SQL,
    "event_summary": reference_sql.EVENT_SUMMARY_SQL,
    "driver_roster": reference_sql.DRIVER_ROSTER_SQL,
    "race_results": reference_sql.RACE_RESULTS_SQL,
    "fastest_laps": reference_sql.FASTEST_LAPS_SQL,
    "checkpoint_times": reference_sql.CHECKPOINT_TIMES_SQL,
    "lap_results": reference_sql.LAP_RESULTS_SQL,
    "log_lines": log_sql.LOG_LINES_SQL,
    "log_sections": log_sql.LOG_SECTIONS_SQL,
    "log_rejects": log_sql.LOG_REJECTS_SQL,
    "log_compounds": log_sql.LOG_COMPOUNDS_SQL,
    "log_max_fuel": log_sql.LOG_MAX_FUEL_SQL,
    "telemetry_events": log_sql.TELEMETRY_EVENTS_SQL,
    "start_grid": log_sql.START_GRID_SQL,
    "best_lap_time": log_sql.BEST_LAP_TIME_SQL,
    "damage_events": log_sql.DAMAGE_EVENTS_SQL,
    "lap_windows": log_sql.LAP_WINDOWS_SQL,
    "pit_lap_assignment": log_sql.PIT_LAP_ASSIGNMENT_SQL,
    "lap_details": log_sql.LAP_DETAILS_SQL,
    "pit_stops": log_sql.PIT_STOPS_SQL,
    "log_drivers": log_sql.LOG_DRIVERS_SQL,
    "validate_race_log": log_sql.VALIDATE_RACE_LOG_SQL,
    "sector_times": reference_sql.SECTOR_TIMES_SQL,
    "theoretical_best_lap": reference_sql.THEORETICAL_BEST_LAP_SQL,
    "stint_summary": log_sql.STINT_SUMMARY_SQL,
    "lap_consistency": log_sql.LAP_CONSISTENCY_SQL,
    "head_to_head": plan_sql.HEAD_TO_HEAD_SQL,
    "track_records": plan_sql.TRACK_RECORDS_SQL,
    "track_leaderboard": plan_sql.TRACK_LEADERBOARD_SQL,
    "driver_form_rolling": plan_sql.DRIVER_FORM_ROLLING_SQL,
    "lap_outliers": plan_sql.LAP_OUTLIERS_SQL,
    "ai_vs_human": plan_sql.AI_VS_HUMAN_SQL,
    "compound_performance": plan_sql.COMPOUND_PERFORMANCE_SQL,
    "fuel_per_lap": plan_sql.FUEL_PER_LAP_SQL,
    "pit_lane_loss": plan_sql.PIT_LANE_LOSS_SQL,
    "lap_stats_rollup": plan_sql.LAP_STATS_ROLLUP_SQL,
    "race_reconcile": plan_sql.RACE_RECONCILE_SQL,
    "vehicle_usage": plan_sql.VEHICLE_USAGE_SQL,
    "driver_name_history": plan_sql.DRIVER_NAME_HISTORY_SQL,
    "validate_race_json": reference_sql.VALIDATE_RACE_JSON_SQL,
    "tire_degradation": plan_sql.TIRE_DEGRADATION_SQL,
    "quality_report": plan_sql.QUALITY_REPORT_SQL,
    "collision_draft_stats": plan_sql.COLLISION_DRAFT_STATS_SQL,
    "laps_led": plan_sql.LAPS_LED_SQL,
    "position_changes": plan_sql.POSITION_CHANGES_SQL,
    "gap_to_leader": plan_sql.GAP_TO_LEADER_SQL,
    "grid_vs_finish": plan_sql.GRID_VS_FINISH_SQL,
    "race_winners": plan_sql.RACE_WINNERS_SQL,
    "retirements": plan_sql.RETIREMENTS_SQL,
    "driver_career": plan_sql.DRIVER_CAREER_SQL,
    "clan_standings": plan_sql.CLAN_STANDINGS_SQL,
    "country_stats": plan_sql.COUNTRY_STATS_SQL,
    "race_calendar": plan_sql.RACE_CALENDAR_SQL,
    "track_catalog": plan_sql.TRACK_CATALOG_SQL,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("race_json", "race_log", "deliveries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected = con.execute(CASES[name])
    columns = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got = _rows(getattr(jobs, name)(spark, data_dir).select(*columns).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
