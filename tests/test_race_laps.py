"""Overtakes, stint pace, combined laps, retention and form against plain Python on small rows."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from pitwall import jobs
from pitwall.plans import careers, race_laps


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_overtakes_match_a_replay(spark):
    rng = random.Random(3)
    rows = [("r", d, lap, cp, None if rng.random() < 0.1 else (lap * 3 + cp) * 10 + rng.randint(0, 3) / 1, 1)
            for d in range(4) for lap in range(1, 5) for cp in range(3) if rng.random() < 0.9]
    crossings = spark.createDataFrame(rows + [("hot", *r[1:]) for r in rows],
                                      "race_id string, driver_index long, lap long, cp long, cp_time double, position long")
    events = spark.createDataFrame([("r", None), ("hot", True)], "race_id string, hotlapping boolean")
    times, want = {(r[1], r[2], r[3]): r[4] for r in rows if r[4] is not None}, set()
    for a, b in itertools.combinations(range(4), 2):
        leader = None
        for lap, cp in itertools.product(range(1, 5), range(3)):
            ta, tb = times.get((a, lap, cp)), times.get((b, lap, cp))
            if ta is None or tb is None or ta == tb:
                continue
            ahead, behind = (a, b) if ta < tb else (b, a)
            if leader not in (None, ahead):
                want.add(("r", lap, cp, ahead, behind, abs(ta - tb)))
            leader = ahead
    got = race_laps.overtakes(crossings, events).collect()
    assert want and {tuple(r)[:6] for r in got} == want and len(got) == len(want)


def test_stint_pace_matches_least_squares(spark, data_dir):
    stints = {(r.race_id, r.driver_id, r.stint): r for r in jobs.stint_summary(spark, data_dir).collect()}
    clean = defaultdict(list)
    for lap in jobs.lap_details(spark, data_dir).collect():
        if lap.lap > 1 and not lap.is_inlap and not lap.is_outlap:
            key = next(k for k, s in stints.items() if k[:2] == (lap.race_id, lap.driver_id) and s.first_lap <= lap.lap <= s.last_lap)
            clean[key].append((lap.lap - stints[key].first_lap + 1, lap.lap_time))
    got = {(r.race_id, r.driver_id, r.stint): r for r in jobs.stint_pace(spark, data_dir).collect()}
    assert clean and got.keys() == clean.keys()
    accounts = defaultdict(list)
    for key, laps in clean.items():
        age, time = np.array(laps, dtype=float).T
        assert (got[key].slope is None) == (len(laps) < 2)
        if len(laps) > 1:
            assert got[key].slope == pytest.approx(np.polyfit(age, time, 1)[0], abs=1e-8)
        accounts[got[key].steam_id].append((age - age.mean(), time - time.mean()))
    for row in got.values():
        age, time = (np.concatenate(part) for part in zip(*accounts[row.steam_id]))
        if row.steam_id in (None, "0") or not (age @ age):
            assert row.driver_slope is None
        else:
            assert row.driver_slope == pytest.approx((age @ time) / (age @ age), abs=1e-8)


def test_combined_laps_hold_every_lap_once(spark, data_dir):
    rows = jobs.combined_laps(spark, data_dir).collect()
    document = {(r.race_id, r.driver_index, r.lap): r.lap_time for r in jobs.lap_results(spark, data_dir).collect()}
    log = {(r.race_id, r.driver_id, r.lap): r for r in jobs.lap_details(spark, data_dir).collect()}
    got = {(r.race_id, r.driver, r.lap): r for r in rows}
    assert len(got) == len(rows) and got.keys() == document.keys() | log.keys()
    for key, row in got.items():
        assert (row.in_json, row.in_log) == (key in document, key in log)
        assert row.lap_time == (document[key] if key in document else log[key].lap_time)
        assert row.is_inlap == (log[key].is_inlap if key in log else None)


def test_retention_counts_accounts_once_a_month(spark):
    starts = {"r1": "2026-01-31T23:30:00Z", "r2": "2026-01-05T10:00:00Z", "r3": "2026-03-01T00:10:00Z", "r4": "soon"}
    entries = [("r1", "a"), ("r2", "a"), ("r3", "a"), ("r2", "b"), ("r3", "c"), ("r4", "d"), ("r1", "0"), ("r1", None)]
    roster = spark.createDataFrame([(r, s, False) for r, s in entries], "race_id string, steam_id string, ai boolean")
    events = spark.createDataFrame(list(starts.items()), "race_id string, utc_start_time string")
    got = sorted((str(r[0]), *r[1:]) for r in careers.driver_retention(roster, events).collect())
    assert got == [("2026-01-01", 0, 2, 2, 1.0), ("2026-01-01", 2, 2, 1, 0.5), ("2026-03-01", 0, 1, 1, 1.0)]


def test_recent_means_do_not_depend_on_blocks(spark):
    finishes = spark.createDataFrame([("a", i, (i * 7) % 11) for i in range(1, 60)], "steam_id string, race_seq long, finish_position long")
    for first, last in ((-4, 0), (-5, -1)):
        for block in (5, 1000):
            got = {r.race_seq: r.m for r in careers.mean_of_recent(finishes, first, last, "m", block).collect()}
            for i in range(1, 60):
                seen = [(j * 7) % 11 for j in range(max(1, i + first), i + last + 1)]
                assert got[i] == (pytest.approx(sum(seen) / len(seen)) if seen else None)
