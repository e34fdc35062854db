"""Race documents: parsing, the six flat tables and lap rebuilding on a golden race."""

import json

import pytest
from pyspark.sql import functions as F

from pitwall.operators import laps, results
from pitwall.sources import race_json
from tests.conftest import landing_tables
from tests.fixtures import GOLDEN_JSON, GOLDEN_LAP_RESULTS

PATH = "exports/srv-test/2024/01/01/race_0000000001.json"
RACE = "exports/srv-test/2024/01/01/race_0000000001"


@pytest.fixture(scope="module")
def docs(spark):
    rj, _, dl = landing_tables(spark, [(PATH, GOLDEN_JSON, 0)])
    return race_json.race_docs(rj, dl).cache()


def test_event_summary(docs):
    row = results.event_summary(docs).collect()[0]
    assert row.race_id == RACE
    assert (row.host, row.event_type, row.track_guid, row.max_laps, row.participants) == ("1001", "Race", "t-1", 2, 3)
    assert row.hotlapping is False


def test_roster_results_fastest(docs):
    roster = results.driver_roster(docs).orderBy("driver_index").collect()
    assert [r.name for r in roster] == ["Ada Lane", "Bo Reyes", "Cy"]
    assert [r.start_position for r in roster] == [2, 1, 3]
    rr = results.race_results(docs).orderBy("entry_order").collect()
    assert [(r.driver_index, r.finish_time) for r in rr] == [(1, 118.0), (0, 119.0), (2, 97.0)]
    fl = results.fastest_laps(docs).orderBy("position").collect()
    assert [r.driver_index for r in fl] == [1, 0, 2]
    assert (fl[0].had_collision, fl[0].had_draft) == (True, True)


def test_checkpoints(docs):
    cps = results.checkpoint_times(docs)
    assert cps.count() == 14
    assert cps.filter("is_sector").count() == 6
    tie = cps.filter("lap = 2 AND cp = 0").orderBy("driver_index").collect()
    assert [r.position for r in tie] == [1, 1, 2]


def test_lap_results_golden(docs):
    rows = laps.lap_results(docs).orderBy("driver_index", "lap").collect()
    got = [(r.driver_index, r.lap, r.lap_time, r.c_flag, r.time_start, r.time_end, r.position_start, r.position_end)
           for r in rows]
    assert got == GOLDEN_LAP_RESULTS
    assert [r.own_c_flag for r in rows] == [1, 2, 0, 3, 0]


def test_sector_times_and_theoretical_best(docs):
    st = laps.sector_times(docs).orderBy("driver_index", "lap", "sector").collect()
    assert [(r.driver_index, r.lap, r.sector, r.sector_time) for r in st][:4] == [
        (0, 1, 0, 30.0), (0, 1, 1, 30.0), (0, 2, 0, 29.0), (0, 2, 1, 30.0)]
    tb = {r.driver_index: r for r in laps.theoretical_best_lap(docs).collect()}
    assert tb[0].best_lap == 59.0 and tb[0].theoretical_best == 59.0 and tb[0].gain == 0.0


def test_dirty_documents(spark):
    doc = json.loads(GOLDEN_JSON)
    doc["host"] = 99000000000245500
    doc["raceStats"]["maxLaps"] = "2"
    doc["extra"] = {"unknown": True}
    del doc["raceStats"]["lapRanking"]
    files = [
        ("a/race_1.json", json.dumps(doc, ensure_ascii=True), 0),
        ("a/race_2.json", GOLDEN_JSON[:200], 1),  # made up: a file cut off mid-way
        ("a/race_3.json", "﻿" + json.dumps({"players": []}), 2),
        ("a/race_4.json", "[1, 2]", 3),
    ]
    rj, _, dl = landing_tables(spark, files)
    status = {r.path: r for r in race_json.validate_race_json(rj, dl).collect()}
    assert status["a/race_1.json"].status == "ok" and status["a/race_1.json"].players == 3
    assert status["a/race_2.json"].status == "unparsable"
    assert status["a/race_3.json"].status == "missing_fields"
    assert status["a/race_4.json"].status == "unparsable"
    docs = race_json.race_docs(rj, dl)
    ev = {r.race_id: r for r in results.event_summary(docs).collect()}
    assert set(ev) == {"a/race_1", "a/race_3"}
    assert ev["a/race_1"].host == "99000000000245500" and ev["a/race_1"].max_laps is None
    assert ev["a/race_3"].participants == 0
    assert results.fastest_laps(docs).count() == 0
    assert laps.lap_results(docs).count() == 5


def test_current_version_wins(spark):
    newer = GOLDEN_JSON.replace('"Test Ring"', '"Test Ring 2"')
    files = [(PATH, GOLDEN_JSON, 0), (PATH, newer, 10), (PATH, GOLDEN_JSON, 5),
             ("x/race_9.json", GOLDEN_JSON, 1), ("x/race_9.json", None, 20)]
    rj, _, dl = landing_tables(spark, files)
    rj = rj.unionByName(rj.filter(F.col("delivery_id") == 2))  # a repeated listing
    ev = results.event_summary(race_json.race_docs(rj, dl)).collect()
    assert [(r.race_id, r.track_name) for r in ev] == [(RACE, "Test Ring 2")]


def test_an_element_of_another_type_keeps_its_place_and_its_neighbours(spark):
    # Made-up damage: numbers, text and null among the objects of each array.
    race = json.loads(GOLDEN_JSON)
    stats = race["raceStats"]
    race["players"].insert(1, 5)
    stats["raceRanking"]["entries"].append("x")
    stats["lapRanking"]["entries"].insert(0, None)
    stats["checkpoints"]["sectorToCheckpoint"] = ["none", 1, {"a": 2}]
    stats["playerStats"][0]["checkpointTimes"].append(7)
    rj, _, dl = landing_tables(spark, [(PATH, json.dumps(race), 0)])
    docs = race_json.race_docs(rj, dl)
    assert [r.name for r in results.driver_roster(docs).orderBy("driver_index").collect()] == ["Ada Lane", None, "Bo Reyes", "Cy"]
    assert [r.driver_index for r in results.race_results(docs).orderBy("entry_order").collect()] == [1, 0, 2, None]
    assert results.fastest_laps(docs).count() == 4
    assert {r.cp for r in results.checkpoint_times(docs).where("is_sector").collect()} == {1}
    assert laps.lap_results(docs).where("driver_index = 0").count() == 2
    assert [r.status for r in race_json.validate_race_json(rj, dl).collect()] == ["ok"]


def test_a_crossing_without_a_time_gives_a_lap_without_times(spark):
    race = json.loads(GOLDEN_JSON)
    race["raceStats"]["playerStats"][0]["checkpointTimes"][1]["times"][0] = None
    rj, _, dl = landing_tables(spark, [(PATH, json.dumps(race), 0)])
    got = laps.lap_results(race_json.race_docs(rj, dl)).where("driver_index = 0").orderBy("lap").collect()
    assert [(r.lap, r.lap_time, r.time_start, r.time_end, r.position_start, r.position_end) for r in got] == [
        (1, None, 0.0, None, 2, None), (2, None, None, 119.0, None, 2)]
