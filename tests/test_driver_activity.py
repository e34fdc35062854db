"""Ratings, playing sessions, pit company and car states against plain replays of made-up races."""

import datetime as dt
import random

import pytest
from pitwall.plans import careers, ratings

BASE = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def season(spark):
    """Random races of ten accounts and an AI driver: (race, start, entries in finishing order)."""
    rng = random.Random(11)
    races = [(f"r{i:03}", BASE + dt.timedelta(minutes=rng.randrange(60 * 24 * 30)), rng.choices("abcdefghij0", k=rng.randrange(1, 7)))
             for i in range(90)] + [("x", None, ["a", "b"]), ("y", BASE, ["a"]), ("z", BASE + dt.timedelta(hours=3), ["a", "b"])]
    roster = [(r, i, s, s == "0") for r, _, field in races for i, s in enumerate(field)]
    results = [(r, i, i, i + 1, float(i)) for r, _, field in races for i in range(len(field))]
    events = [(r, start and start.strftime("%Y-%m-%dT%H:%M:%SZ"), r[-1]) for r, start, _ in races]
    return races, (spark.createDataFrame(roster, "race_id string, driver_index long, steam_id string, ai boolean"),
                   spark.createDataFrame(results, "race_id string, driver_index long, entry_order long, laps_completed long, finish_time double"),
                   spark.createDataFrame(events, "race_id string, utc_start_time string, track_guid string"))


def replay(races):
    """Ratings day by day, one race after the other."""
    rating, rows = {}, {}
    for day in sorted({s.date() for _, s, _ in races if s}):
        changes = {}
        for _, start, field in races:
            humans = [s for s in dict.fromkeys(field) if s != "0"]
            if start is None or start.date() != day or len(humans) < 2:
                continue
            for i, own in enumerate(humans):
                gain = sum((i < j) - 1 / (1 + 10 ** ((rating.get(o, 1500) - rating.get(own, 1500)) / 400)) for j, o in enumerate(humans) if i != j)
                changes.setdefault(own, []).append(32 / (len(humans) - 1) * gain)
        for own, c in changes.items():
            before = rating.get(own, 1500)
            rows[own, day] = len(c), before, before + sum(c) / len(c)
        rating |= {own: rows[own, day][2] for own in changes}
    return rows


def test_ratings_match_a_replay_and_resume(season, tmp_path):
    races, (roster, results, events) = season
    expected = replay(races)
    early = events.where("utc_start_time < '2026-03-12'")
    first = ratings.driver_rating_history(roster, results, early, str(tmp_path), days_at_once=5).collect()
    assert {r["day"] for r in first} == {d for _, d in expected if d < dt.date(2026, 3, 12)}
    stored = sorted(p.name for p in (tmp_path / ratings.HISTORY).iterdir())
    rows = ratings.driver_rating_history(roster, results, events, str(tmp_path), days_at_once=12).collect()
    assert sorted(p.name for p in (tmp_path / ratings.HISTORY).iterdir())[:len(stored)] == stored
    assert len(rows) == len(expected)
    for r in rows:
        assert (r["races"], r["rating_before"], r["rating"]) == pytest.approx(expected[r["steam_id"], r["day"]], abs=1e-6)


def test_race_by_race_ratings_match_a_replay(season):
    races, tables = season
    rating, rated, peak = {}, {}, {}
    for _, _, field in sorted((s, r, f) for r, s, f in races if s):
        humans = [s for s in dict.fromkeys(field) if s != "0"]
        before = {s: rating.get(s, 1500) for s in humans}
        for i, own in enumerate(humans if len(humans) > 1 else []):
            gain = sum((i < j) - 1 / (1 + 10 ** ((before[o] - before[own]) / 400)) for j, o in enumerate(humans) if i != j)
            rating[own] = before[own] + 32 / (len(humans) - 1) * gain
            rated[own], peak[own] = rated.get(own, 0) + 1, max(peak.get(own, 1500), rating[own])
    rows = {r["steam_id"]: r for r in ratings.driver_ratings(*tables).collect()}
    assert set(rows) == set(rating)
    for s, r in rows.items():
        assert (r["rating"], r["rated_races"], r["peak"]) == pytest.approx((rating[s], rated[s], peak[s]), abs=1e-6)


def test_ratings_do_not_depend_on_the_periods(season, tmp_path, monkeypatch):
    _, tables = season
    whole = {r["steam_id"]: r for r in ratings.driver_ratings(*tables).collect()}
    days = {(r["steam_id"], r["day"]): r for r in ratings.driver_rating_history(*tables, str(tmp_path / "a")).collect()}
    monkeypatch.setattr(ratings, "ENTRIES_AT_ONCE", 60)
    assert {r["steam_id"]: r for r in ratings.driver_ratings(*tables).collect()} == whole
    cut = ratings.driver_rating_history(*tables, str(tmp_path / "b")).collect()
    assert {(r["steam_id"], r["day"]): r for r in cut} == days
    assert len(list((tmp_path / "b" / ratings.HISTORY).iterdir())) > 2


@pytest.mark.parametrize("by_day", [False, True])
def test_long_careers_are_rated_in_one_go(spark, tmp_path, monkeypatch, by_day):
    """The number of tables stored on the way does not grow with the races of an account."""
    races = spark.range(600).selectExpr("concat('r', id) as race_id", "id")
    roster = races.selectExpr("race_id", "explode(array(0L, 1L)) as driver_index", "false as ai").selectExpr(
        "*", "if(driver_index = 0, 'a', 'b') as steam_id")
    results = roster.selectExpr("race_id", "driver_index", "driver_index as entry_order")
    starts = races.selectExpr("race_id", "concat(date_add(date'2025-01-01', int(id / 2)), 'T10:00:00Z') as utc_start_time")
    stored = []
    for name in ("materialize", "write_batch"):
        monkeypatch.setattr(ratings, name, lambda df, *a, keep=getattr(ratings, name): stored.append(1) or keep(df, *a))
    if by_day:
        rows = ratings.driver_rating_history(roster, results, starts, str(tmp_path)).collect()
        assert len(rows) == 600 and {r["races"] for r in rows} == {2}
    else:
        rows = ratings.driver_ratings(roster, results, starts).collect()
        assert {r["rated_races"] for r in rows} == {600}
    assert len(stored) < 5


def test_sessions_match_a_replay(season):
    races, tables = season
    starts, expected = {}, []
    for r, start, field in races:
        for s in set(field) - {"0"}:
            starts.setdefault(s, []).append((start, r, field.index(s))) if start else None
    for s, own in starts.items():
        own.sort()
        groups = [[own[0]]]
        for race in own[1:]:
            if race[0] - groups[-1][-1][0] < dt.timedelta(hours=3):
                groups[-1].append(race)
            else:
                groups.append([race])
        expected += [(s, g[0][0], g[-1][0], len(g), len({r[-1] for _, r, _ in g}), sum(i + 1 for *_, i in g), sum(i for *_, i in g)) for g in groups]
    rows = careers.playing_sessions(tables[0], tables[1], tables[2])
    assert sorted(map(tuple, rows.collect())) == sorted(expected)


def test_pace_solves_the_least_squares_problem(spark):
    import numpy as np

    from pitwall.plans import pace

    # Made-up laps: accounts 0 to 5 share tracks a to c, 6 and 7 share d and e; many laps are one account's.
    rng = np.random.default_rng(14)
    laps = [(int(rng.choice(6, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1])), str(rng.choice(list("abc")))) for _ in range(300)]
    laps += [(int(rng.integers(6, 8)), str(rng.choice(list("de")))) for _ in range(20)]
    times = [60 * (1 + ord(t) - 97) * (1 + 0.02 * s) * rng.uniform(0.97, 1.03) for s, t in laps]
    tracks = sorted({t for _, t in laps})
    design = np.zeros((len(laps) + 8, 8 + len(tracks)))
    for row, (s, t) in enumerate(laps):
        design[row, s] = design[row, 8 + tracks.index(t)] = 1
    design[len(laps):, :8] = np.eye(8)
    expected = np.exp(np.linalg.lstsq(design, np.r_[np.log(times), np.zeros(8)], rcond=None)[0][:8])
    clean = spark.createDataFrame([(str(s), t, float(x)) for (s, t), x in zip(laps, times)], "steam_id string, track_guid string, lap_time double")
    rows = {int(r["steam_id"]): r for r in pace.driver_pace(clean).collect()}
    assert [rows[i]["pace"] for i in range(8)] == pytest.approx(expected.tolist(), rel=1e-6)
    assert sum(r["laps"] for r in rows.values()) == len(laps) and pace.driver_pace(clean.limit(0)).count() == 0
