"""Race logs: sections, rejects, typed telemetry and the pit-aware lap table."""

import pytest

from pitwall.operators import pits, telemetry
from pitwall.sources import race_log
from tests.conftest import landing_tables
from tests.fixtures import GOLDEN_LAP_DETAILS, GOLDEN_LAP_DETAILS_COLUMNS, GOLDEN_LOG

PATH = "exports/srv-test/2024/01/01/race_0000000001.details.log"


def parse(spark, logs):
    files = [(f"r/race_{i}.details.log", text, i) for i, text in enumerate(logs)]
    _, rl, dl = landing_tables(spark, files)
    f = race_log.log_files(rl, dl)
    classified = race_log.classify_lines(race_log.log_lines(f)).cache()
    return classified, race_log.telemetry_events(classified).cache()


@pytest.fixture(scope="module")
def golden(spark):
    return parse(spark, [GOLDEN_LOG])


def test_roster_and_rejects(golden):
    classified, events = golden
    drivers = race_log.log_drivers(classified).orderBy("driver_id").collect()
    assert [(r.team, r.name) for r in drivers] == [("[RED]", "Ada Lane"), ("", "Bo"), ("", "Cy")]
    assert [r.full_name for r in drivers] == ["Ada Lane", "Bo Reyes", "Cy"]
    assert events.count() == 12
    rejects = race_log.log_rejects(classified).orderBy("line_no").collect()
    assert [(r.section, r.reason) for r in rejects] == [("events", "bad_number"), ("events", "too_few_tokens")]


def test_grid_best_lap_fuel(golden, spark):
    classified, events = golden
    grid = telemetry.start_grid(events).orderBy("start_position").collect()
    assert [r.driver_id for r in grid] == [1, 0, 2]
    races = classified.select("race_id").distinct()
    assert telemetry.best_lap_time(races, events).collect()[0].best_lap_ticks == 200000
    assert race_log.log_max_fuel(classified).collect()[0].fuel_divisor == 200.0


def test_lap_details_golden(golden):
    _, events = golden
    rows = pits.lap_details(events).orderBy("lap", "driver_id").collect()
    got = [tuple(r[c] for c in GOLDEN_LAP_DETAILS_COLUMNS) for r in rows]
    assert len(got) == len(GOLDEN_LAP_DETAILS)
    for g, e in zip(got, GOLDEN_LAP_DETAILS):
        assert g == pytest.approx(e)
    stale = [r for r in rows if r.driver_id == 1 and r.lap == 2][0]
    assert (stale.tire_compound_start, stale.tire_compound_fitted) == (0, 1)


HEADER = "PlayerCount 2\n0 1 0 A\n1 2 0 B\nTireCompoundCount 1\n0 Soft 1000 1\nMaxFuel 100\nEvents\n"


def test_pit_edge_cases(spark):
    log = HEADER + "\n".join([
        "0 Start 0 0 100 0 0 10000",
        "0 Start 1 0 100 0 0 10000",
        "50 PitIn 0 0 90 10 0 10000",      # exactly the midpoint of lap 1: after the line
        "100 Lap 0 1 80 20 0 10000",
        "100 Lap 1 1 80 20 0 10000",
        "150 PitIn 1 1 70 30 0 9000",
        "160 PitIn 1 1 60 40 0 8000",       # two PitIn charged to one lap: the later wins
        "200 Lap 1 2 50 50 0 7000",
        "200 Lap 0 3 50 50 0 7000",         # counter jumps from 1 to 3
    ]) + "\n"
    _, events = parse(spark, [log])
    assign = {r.seq: r for r in pits.pit_lap_assignment(events).collect()}
    assert (assign[2].before_line, assign[2].target_lap, assign[2].status) == (False, None, "lap_zero")
    details = {(r.driver_id, r.lap): r for r in pits.lap_details(events).collect()}
    assert set(details) == {(0, 1), (1, 1), (1, 2)}
    assert details[(1, 2)].hit_points_end == 8000 and details[(1, 2)].is_inlap


def test_quirky_lines(spark):
    log = ("# made-up export\r\nPlayerCount 3\r\n0 1 0 [TAG]\r\n1\t2\t0\tTab Name\r\n2 3 0 [A B] Name\r\n"
           "TireCompoundCount 1\r\n0 Soft 0 1\r\nMaxFuel x\r\nEvents\r\nEvents\r\n"
           "0 Start 0 0 100 0 0 10000 extra\r\n10 Lap 0 1.5 90 10 0 10000\r\n")
    classified, events = parse(spark, [log])
    drivers = race_log.log_drivers(classified).orderBy("driver_id").collect()
    assert drivers[0].name is None and drivers[0].full_name is None
    assert (drivers[1].name, drivers[1].full_name) == ("Tab", "Tab Name")
    assert (drivers[2].team, drivers[2].name, drivers[2].full_name) == ("[A", "B] Name", "Name")
    ev = events.collect()
    assert len(ev) == 1 and ev[0].tire_percentage is None and ev[0].fuel_percentage == 10000.0
    rejects = {r.section: r.reason for r in race_log.log_rejects(classified).collect()}
    assert rejects == {"max_fuel": "bad_number", "events": "bad_number"}


def test_two_races_with_same_driver_ids(spark):
    classified, events = parse(spark, [GOLDEN_LOG, GOLDEN_LOG.replace("30000 Start 2", "30000 Start 2")])
    per_race = pits.lap_details(events).groupBy("race_id").count().collect()
    assert sorted(r["count"] for r in per_race) == [5, 5]


def test_log_lines_numbering(spark):
    _, rl, dl = landing_tables(spark, [("r/a.details.log", "x\r\n\ny", 0), ("r/b.details.log", "only\n", 1)])
    lines = race_log.log_lines(race_log.log_files(rl, dl)).orderBy("race_id", "line_no").collect()
    assert [(r.race_id, r.line_no, r.line) for r in lines] == [
        ("r/a", 1, "x"), ("r/a", 2, ""), ("r/a", 3, "y"), ("r/b", 1, "only")]



def test_white_space_of_any_script_separates_tokens(spark):
    # Made-up lines with a no-break space after the id and an ideographic one at the end of a name.
    log = "PlayerCount 1\n0 1001 0 Ada　\n 1 1002 0 [X] Bo Li　\nEvents\n5 Start 0 0 1 0 0 1\n"
    classified, events = parse(spark, [log])
    rows = race_log.log_drivers(classified).orderBy("driver_id").collect()
    assert [(r.steam_id, r.team, r.name, r.full_name) for r in rows] == [("1001", "", "Ada", "Ada"), ("1002", "[X]", "Bo Li", "Bo Li")]
    assert events.count() == 1 and race_log.log_rejects(classified).count() == 0


def test_lap_details_split_the_lines_once(spark):
    _, rl, dl = landing_tables(spark, [(PATH, GOLDEN_LOG, 0)])
    lines = race_log.log_lines(race_log.log_files(rl, dl))
    details = pits.lap_details(race_log.telemetry_events(race_log.classify_lines(lines)))
    plan = details._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode(") == 1
