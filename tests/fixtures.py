"""Hand-made golden races: one JSON result document and the same race's text log.

The races are invented for the tests. Drivers 0 and 1 tie on lap 1 and driver 2 retires
during lap 2; in the log, driver 0 stops before the line and driver 1 after it, and two
lines are malformed.
"""

GOLDEN_JSON = """{
  "utcStartTime": "2024-01-01T12:00:00Z", "host": "1001", "eventType": "Race", "finishedState": "Finished",
  "level": {"name": "Test Ring", "guid": "t-1", "makerId": "9", "levelType": "Circuit"},
  "players": [
    {"player": {"localIndex": 0, "name": "Ada Lane", "id": "1001", "ai": false, "clan": "RED", "flag": "DE"},
     "vehicle": {"name": "GT", "guid": "v-1"}, "startPosition": 2},
    {"player": {"localIndex": 0, "name": "Bo Reyes", "id": "1002", "ai": false, "clan": "", "flag": "FI"},
     "vehicle": {"name": "GT", "guid": "v-1"}, "startPosition": 1},
    {"player": {"localIndex": 0, "name": "Cy", "id": "1003", "ai": true, "clan": "", "flag": "AU"},
     "vehicle": {"name": "GT", "guid": "v-1"}, "startPosition": 3}
  ],
  "raceStats": {
    "maxLaps": 2, "maxTimeWithoutStartTime": 6000000, "startTime": 30000, "hotlapping": false,
    "raceRanking": {"entries": [
      {"playerIndex": 1, "time": 1180000, "lapsCompleted": 2, "lastCheckpoint": 0},
      {"playerIndex": 0, "time": 1190000, "lapsCompleted": 2, "lastCheckpoint": 0},
      {"playerIndex": 2, "time": 970000, "lapsCompleted": 1, "lastCheckpoint": 1}]},
    "lapRanking": {"entries": [
      {"playerIndex": 1, "lap": 2, "time": 580000, "cFlags": 3},
      {"playerIndex": 0, "lap": 2, "time": 590000, "cFlags": 2},
      {"playerIndex": 2, "lap": 1, "time": 650000, "cFlags": 0}]},
    "checkpoints": {"sectorToCheckpoint": [1]},
    "playerStats": [
      {"checkpointTimes": [{"cFlags": 1, "times": [30000, 330000]}, {"cFlags": 2, "times": [630000, 920000]}, {"cFlags": 0, "times": [1220000]}]},
      {"checkpointTimes": [{"cFlags": 0, "times": [30000, 320000]}, {"cFlags": 3, "times": [630000, 930000]}, {"cFlags": 0, "times": [1210000]}]},
      {"checkpointTimes": [{"cFlags": 0, "times": [30000, 350000]}, {"cFlags": 1, "times": [680000, 1000000]}]}
    ]
  }
}"""

GOLDEN_LAP_RESULTS = [
    # driver_index, lap, lap_time, c_flag, time_start, time_end, position_start, position_end
    (0, 1, 60.0, 2, 0.0, 60.0, 2, 1),
    (0, 2, 59.0, 0, 60.0, 119.0, 1, 2),
    (1, 1, 60.0, 3, 0.0, 60.0, 1, 1),
    (1, 2, 58.0, 0, 60.0, 118.0, 1, 1),
    (2, 1, 65.0, 1, 0.0, 65.0, 3, 2),
]

GOLDEN_LOG = """PlayerCount 3
0 1001 0 [RED] Ada Lane
1 1002 0 Bo Reyes
2 1003 0 Cy
TireCompoundCount 2
0 Soft 1000 1.0
1 Hard 2000 0.9
MaxFuel 200
Events
# time type player laps fuel wear compound hp
30000 Start 1 0 200 0 0 10000
30000 Start 0 0 200 0 0 10000
30000 Start 2 0 200 0 1 10000
550000 PitIn 0 0 160 400 0 9000
580000 PitOut 0 0 200 0 1 10000
630000 Lap 0 1 196 20 1 10000
630000 Lap 1 1 150 500 0 9800
660000 PitIn 1 1 148 520 0 9800
680000 Lap 2 1 154 300 1 7000
690000 PitOut 1 1 180 0 1 10000
oops Lap 2 2 100 600 1 7000
700000 Lap 2
1210000 Finished 1 2 140 400 1 10000
1220000 Finished 0 2 150 500 1 9500
"""

GOLDEN_LAP_DETAILS_COLUMNS = (
    "driver_id,time_start,time_end,lap,tire_compound_start,tire_wear_start,tire_wear_end,tire_perc_start,"
    "tire_perc_end,fuel_used_start,fuel_used_end,fuel_perc_start,fuel_perc_end,hit_points_start,hit_points_end,"
    "is_inlap,is_outlap,tire_perc_avg,fuel_perc_avg,hit_points_avg,fuel_used,tire_used,lap_time,position_start,"
    "position_end").split(",")

GOLDEN_LAP_DETAILS = [
    (0, 30000, 630000, 1, 0, 0, 400, 100, 60, 200, 160, 100, 80, 10000, 9000, True, False, 80, 90, 9500, 40, 400, 60, 2, 1),
    (1, 30000, 630000, 1, 0, 0, 520, 100, 48, 200, 148, 100, 74, 10000, 9800, True, False, 74, 87, 9900, 52, 520, 60, 1, 1),
    (2, 30000, 680000, 1, 1, 0, 300, 100, 85, 200, 154, 100, 77, 10000, 7000, False, False, 92.5, 88.5, 8500, 46, 300, 65, 3, 3),
    (0, 630000, 1220000, 2, 1, 0, 500, 100, 75, 200, 150, 100, 75, 10000, 9500, False, True, 87.5, 87.5, 9750, 50, 500, 59, 1, 2),
    (1, 630000, 1210000, 2, 0, 0, 400, 100, 80, 180, 140, 90, 70, 10000, 10000, False, True, 90, 80, 10000, 40, 400, 58, 1, 1),
]
