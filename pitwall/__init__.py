"""pitwall: race result and telemetry analytics on Spark.

Racing-game servers export two files per session: a nested JSON result document and a
sectioned text log. pitwall turns any number of them into flat, typed tables (events,
rosters, results, fastest laps, checkpoint crossings, lap times and positions, pit-aware lap
details) and builds standings, career, track and tire analytics on top.

Every per-race computation is keyed by ``race_id``. Inputs are hash-partitioned by
``race_id`` once, so the windows, aggregates and per-race joins that follow run without
another shuffle.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "jobs"]
