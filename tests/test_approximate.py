"""Approximate aggregates against brute force: stated rank and count error bounds hold."""

import math
import os
from collections import defaultdict

from pitwall import jobs
from pitwall.sources import ledger, tables


def test_lap_time_percentiles_within_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    laps = jobs.lap_results(spark, data_dir).join(
        jobs.event_summary(spark, data_dir).select("race_id", "track_guid"), "race_id").filter("track_guid IS NOT NULL")
    values = defaultdict(list)
    for r in laps.select("track_guid", "lap_time").collect():
        values[r.track_guid].append(r.lap_time)
    for row in jobs.lap_time_percentiles(spark, data_dir).collect():
        vals = sorted(values[row.track_guid])
        assert row.laps == len(vals)
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(p * len(vals))
            slack = max(1, int(0.01 * len(vals))) if len(vals) >= 100 else 0
            allowed = set(vals[max(0, exact_rank - 1 - slack):exact_rank + slack])
            assert got in allowed


def test_approx_distinct_drivers_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    roster = jobs.driver_roster(spark, data_dir).filter("steam_id IS NOT NULL AND steam_id <> '0' AND ai IS NOT TRUE")
    ev = jobs.event_summary(spark, data_dir).selectExpr(
        "race_id", "track_guid", "trunc(to_date(try_to_timestamp(utc_start_time)), 'month') AS month").filter(
        "track_guid IS NOT NULL AND month IS NOT NULL")
    rows = roster.join(ev, "race_id").select("track_guid", "month", "steam_id").distinct().collect()
    exact = defaultdict(int)
    for r in rows:
        exact[(r.track_guid, r.month)] += 1
    got = {(r.track_guid, r.month): r.drivers_est for r in jobs.approx_distinct_drivers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_delivery_latency_within_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    files = jobs.current_exports(spark, data_dir).filter("kind = 'json'").select("race_id", "first_landed_at")
    current = ledger.current_exports(tables.deliveries(spark, data_dir)).filter("kind = 'json'")
    servers = {r.race_id: r.server for r in current.collect()}
    starts = jobs.event_summary(spark, data_dir).selectExpr("race_id", "try_to_timestamp(utc_start_time) AS start")
    lat = defaultdict(list)
    for r in files.join(starts, "race_id").filter("start IS NOT NULL").collect():
        lat[servers[r.race_id]].append((r.first_landed_at - r.start).total_seconds())
    for row in jobs.delivery_latency(spark, data_dir).collect():
        vals = sorted(lat[row.server])
        assert row.files == len(vals) and math.isclose(row.max_latency, vals[-1], rel_tol=1e-9)
        for p, got in ((0.5, row.p50), (0.95, row.p95)):
            exact_rank = math.ceil(p * len(vals))
            slack = max(1, int(0.01 * len(vals))) if len(vals) >= 100 else 0
            assert any(math.isclose(got, v, rel_tol=1e-9)
                       for v in vals[max(0, exact_rank - 1 - slack):exact_rank + slack])
