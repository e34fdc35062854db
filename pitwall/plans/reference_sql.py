"""Reference SQL (DuckDB dialect) for standings, account and track analytics.

Each statement builds on the reference statements of the flat tables (as named
sub-queries), over views named after the landing tables.
"""

from pitwall.operators.reference_sql import (
    DRIVER_ROSTER_SQL,
    EVENT_SUMMARY_SQL,
    FASTEST_LAPS_SQL,
    LAP_RESULTS_SQL,
    RACE_RESULTS_SQL,
    VALIDATE_RACE_JSON_SQL,
)
from pitwall.sources.reference_sql import LAP_DETAILS_SQL, LOG_COMPOUNDS_SQL, LOG_MAX_FUEL_SQL, LOG_REJECTS_SQL


def _with(**tables: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items()) + "\n"


_HUMAN = "steam_id IS NOT NULL AND steam_id <> '0' AND ai IS NOT TRUE"

COLLISION_DRAFT_STATS_SQL = _with(lr=LAP_RESULTS_SQL) + """
SELECT race_id, driver_index, count(*) AS laps,
       count(*) FILTER (WHERE (own_c_flag & 1) <> 0) AS collision_laps,
       count(*) FILTER (WHERE (own_c_flag & 2) <> 0) AS draft_laps,
       count(*) FILTER (WHERE own_c_flag = 0) AS clean_laps
FROM lr GROUP BY race_id, driver_index
"""

LAPS_LED_SQL = _with(lr=LAP_RESULTS_SQL) + """
SELECT race_id, driver_index, count(*) AS laps, count(*) FILTER (WHERE position_end = 1) AS laps_led,
       min(lap) FILTER (WHERE position_end = 1) AS first_lap_led
FROM lr GROUP BY race_id, driver_index
"""

POSITION_CHANGES_SQL = _with(lr=LAP_RESULTS_SQL) + """
SELECT race_id, driver_index, CAST(sum(position_start - position_end) AS BIGINT) AS net_gain,
       count(*) FILTER (WHERE position_end < position_start) AS laps_gained,
       count(*) FILTER (WHERE position_end > position_start) AS laps_lost,
       min(position_end) AS best_position
FROM lr WHERE position_start IS NOT NULL AND position_end IS NOT NULL GROUP BY race_id, driver_index
"""

GAP_TO_LEADER_SQL = _with(lr=LAP_RESULTS_SQL) + """
, ticks AS (SELECT race_id, driver_index, lap, CAST(round(time_end * 1e4) AS BIGINT) AS t FROM lr)
SELECT a.race_id, a.driver_index, a.lap,
       (a.t - (SELECT min(b.t) FROM ticks b WHERE b.race_id = a.race_id AND b.lap = a.lap)) / 1e4 AS gap,
       coalesce(a.t - (SELECT max(b.t) FROM ticks b WHERE b.race_id = a.race_id AND b.lap = a.lap AND b.t < a.t), 0)
         / 1e4 AS interval
FROM ticks a
"""

GRID_VS_FINISH_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL) + """
SELECT rr.race_id, rr.driver_index, ro.steam_id, ro.start_position, rr.entry_order + 1 AS finish_position,
       ro.start_position - (rr.entry_order + 1) AS gained
FROM rr LEFT JOIN ro ON ro.race_id = rr.race_id AND ro.driver_index = rr.driver_index
"""

RACE_WINNERS_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + """
SELECT w.race_id, w.driver_index AS winner_index, ro.steam_id AS winner_steam_id, ro.name AS winner_name,
       ev.track_guid, w.laps_completed,
       CASE WHEN s.laps_completed = w.laps_completed THEN s.finish_time - w.finish_time END AS margin
FROM rr w
LEFT JOIN rr s ON s.race_id = w.race_id AND s.entry_order = 1
LEFT JOIN ro ON ro.race_id = w.race_id AND ro.driver_index = w.driver_index
LEFT JOIN ev ON ev.race_id = w.race_id
WHERE w.entry_order = 0
"""

RETIREMENTS_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + """
SELECT rr.race_id, rr.driver_index, ro.steam_id, ro.name, rr.laps_completed, rr.last_checkpoint, ev.max_laps,
       ev.finished_state
FROM rr JOIN ev ON ev.race_id = rr.race_id
LEFT JOIN ro ON ro.race_id = rr.race_id AND ro.driver_index = rr.driver_index
WHERE ev.max_laps IS NOT NULL AND ev.hotlapping IS NOT TRUE AND rr.laps_completed < ev.max_laps
"""

DRIVER_CAREER_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL,
                          fl=FASTEST_LAPS_SQL) + f"""
, h AS (SELECT race_id, driver_index, steam_id FROM ro WHERE {_HUMAN})
, races AS (SELECT steam_id, count(DISTINCT race_id) AS races FROM h GROUP BY steam_id)
, ent AS (
  SELECT h.steam_id, count(*) FILTER (WHERE rr.entry_order = 0) AS wins,
         count(*) FILTER (WHERE rr.entry_order < 3) AS podiums,
         count(*) FILTER (WHERE ev.max_laps IS NOT NULL AND rr.laps_completed >= ev.max_laps) AS finishes,
         sum(rr.laps_completed) AS laps
  FROM h JOIN rr ON rr.race_id = h.race_id AND rr.driver_index = h.driver_index
  LEFT JOIN ev ON ev.race_id = h.race_id GROUP BY h.steam_id
), aw AS (
  SELECT h.steam_id, count(*) AS n FROM h JOIN fl ON fl.race_id = h.race_id AND fl.driver_index = h.driver_index
  WHERE fl.position = 1 GROUP BY h.steam_id
)
SELECT r.steam_id, r.races, coalesce(e.wins, 0) AS wins, coalesce(e.podiums, 0) AS podiums,
       coalesce(e.finishes, 0) AS finishes, CAST(coalesce(e.laps, 0) AS BIGINT) AS laps,
       coalesce(aw.n, 0) AS fastest_lap_awards
FROM races r LEFT JOIN ent e ON e.steam_id = r.steam_id LEFT JOIN aw ON aw.steam_id = r.steam_id
"""

CLAN_STANDINGS_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL) + f"""
, h AS (SELECT *, upper(regexp_replace(clan, '^\\s+|\\s+$', '', 'g')) AS c FROM ro WHERE {_HUMAN})
, won AS (SELECT DISTINCT race_id, driver_index FROM rr WHERE entry_order = 0)
SELECT h.c AS clan, count(DISTINCT h.steam_id) AS members, count(*) AS starts,
       count(won.race_id) AS wins
FROM h LEFT JOIN won ON won.race_id = h.race_id AND won.driver_index = h.driver_index
WHERE h.c IS NOT NULL AND h.c <> '' GROUP BY h.c
"""

COUNTRY_STATS_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL) + f"""
, h AS (SELECT *, CASE WHEN flag <> '' THEN flag END AS f FROM ro WHERE {_HUMAN})
, won AS (SELECT DISTINCT race_id, driver_index FROM rr WHERE entry_order = 0)
SELECT h.f AS flag, count(DISTINCT h.steam_id) AS drivers, count(*) AS starts, count(won.race_id) AS wins
FROM h LEFT JOIN won ON won.race_id = h.race_id AND won.driver_index = h.driver_index GROUP BY h.f
"""

RACE_CALENDAR_SQL = _with(ev=EVENT_SUMMARY_SQL) + """
, s AS (SELECT *, TRY_CAST(utc_start_time AS TIMESTAMPTZ) AS start FROM ev)
SELECT CAST(start AS DATE) AS day, event_type, count(*) AS races, count(DISTINCT track_guid) AS tracks,
       CAST(sum(participants) AS BIGINT) AS participants
FROM s WHERE start IS NOT NULL GROUP BY 1, 2
"""

TRACK_CATALOG_SQL = _with(ev=EVENT_SUMMARY_SQL) + """
, s AS (SELECT *, TRY_CAST(utc_start_time AS TIMESTAMPTZ) AS start FROM ev WHERE track_guid IS NOT NULL)
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY track_guid ORDER BY start DESC NULLS LAST, race_id DESC) AS rn FROM s
)
SELECT l.track_guid, l.track_name, l.track_maker_id, l.track_type,
       (SELECT count(*) FROM s WHERE s.track_guid = l.track_guid) AS races,
       (SELECT min(start) FROM s WHERE s.track_guid = l.track_guid) AS first_seen,
       (SELECT max(start) FROM s WHERE s.track_guid = l.track_guid) AS last_seen
FROM latest l WHERE rn = 1
"""

HEAD_TO_HEAD_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL) + f"""
, best AS (
  SELECT ro.race_id, ro.steam_id, min(rr.entry_order) AS o
  FROM ro JOIN rr ON rr.race_id = ro.race_id AND rr.driver_index = ro.driver_index
  WHERE {_HUMAN} GROUP BY ro.race_id, ro.steam_id
)
SELECT a.steam_id AS account_a, b.steam_id AS account_b, count(*) AS meetings,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM best a JOIN best b ON a.race_id = b.race_id AND a.steam_id < b.steam_id
GROUP BY 1, 2
"""

TRACK_RECORDS_SQL = _with(lr=LAP_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + """
, laps AS (
  SELECT lr.*, ev.track_guid, TRY_CAST(ev.utc_start_time AS TIMESTAMPTZ) AS start
  FROM lr JOIN ev ON ev.race_id = lr.race_id WHERE ev.track_guid IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_guid ORDER BY lap_time, start NULLS LAST, race_id, driver_index, lap)
              AS rn, count(*) OVER (PARTITION BY track_guid) AS laps_timed
  FROM laps
)
SELECT r.track_guid, r.lap_time AS record_time, r.race_id, r.driver_index, r.lap, ro.steam_id, r.laps_timed
FROM ranked r LEFT JOIN ro ON ro.race_id = r.race_id AND ro.driver_index = r.driver_index WHERE r.rn = 1
"""

TRACK_LEADERBOARD_SQL = _with(lr=LAP_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + f"""
, best AS (
  SELECT ev.track_guid, ro.steam_id, min(lr.lap_time) AS best
  FROM lr JOIN ro ON ro.race_id = lr.race_id AND ro.driver_index = lr.driver_index
  JOIN ev ON ev.race_id = lr.race_id
  WHERE {_HUMAN.replace('steam_id', 'ro.steam_id').replace('ai IS', 'ro.ai IS')} AND ev.track_guid IS NOT NULL
  GROUP BY 1, 2
), ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY track_guid ORDER BY best) AS BIGINT) AS rank FROM best)
SELECT track_guid, rank, steam_id, best FROM ranked WHERE rank <= 10
"""

DRIVER_FORM_ROLLING_SQL = _with(rr=RACE_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + f"""
, best AS (
  SELECT ro.race_id, ro.steam_id, min(rr.entry_order) + 1 AS finish_position
  FROM ro JOIN rr ON rr.race_id = ro.race_id AND rr.driver_index = ro.driver_index
  WHERE {_HUMAN.replace('steam_id', 'ro.steam_id').replace('ai IS', 'ro.ai IS')} GROUP BY 1, 2
), dated AS (
  SELECT b.*, TRY_CAST(ev.utc_start_time AS TIMESTAMPTZ) AS start FROM best b JOIN ev ON ev.race_id = b.race_id
)
SELECT steam_id, race_id, row_number() OVER w AS race_seq, finish_position,
       avg(finish_position) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM dated WHERE start IS NOT NULL
WINDOW w AS (PARTITION BY steam_id ORDER BY start, race_id)
"""

LAP_OUTLIERS_SQL = _with(lr=LAP_RESULTS_SQL, ev=EVENT_SUMMARY_SQL) + """
, laps AS (SELECT lr.*, ev.track_guid FROM lr JOIN ev ON ev.race_id = lr.race_id WHERE ev.track_guid IS NOT NULL)
, med AS (SELECT track_guid, median(lap_time) AS track_median FROM laps GROUP BY track_guid)
SELECT race_id, driver_index, lap, l.track_guid, lap_time, track_median, lap_time / track_median AS ratio
FROM laps l JOIN med m ON m.track_guid = l.track_guid WHERE lap_time < 0.6 * track_median
"""

AI_VS_HUMAN_SQL = _with(lr=LAP_RESULTS_SQL, ro=DRIVER_ROSTER_SQL, rr=RACE_RESULTS_SQL, ev=EVENT_SUMMARY_SQL) + """
, kind AS (SELECT race_id, driver_index, coalesce(ai, false) OR coalesce(steam_id = '0', false) AS is_ai FROM ro)
, tracks AS (SELECT race_id, track_guid FROM ev WHERE track_guid IS NOT NULL)
, best AS (
  SELECT t.track_guid, min(lr.lap_time) FILTER (WHERE NOT k.is_ai) AS human_best,
         min(lr.lap_time) FILTER (WHERE k.is_ai) AS ai_best
  FROM lr JOIN kind k ON k.race_id = lr.race_id AND k.driver_index = lr.driver_index
  JOIN tracks t ON t.race_id = lr.race_id GROUP BY 1
), wins AS (
  SELECT t.track_guid, count(DISTINCT rr.race_id) AS races,
         count(DISTINCT rr.race_id) FILTER (WHERE coalesce(k.is_ai, false)) AS ai_wins
  FROM rr JOIN tracks t ON t.race_id = rr.race_id
  LEFT JOIN kind k ON k.race_id = rr.race_id AND k.driver_index = rr.driver_index
  WHERE rr.entry_order = 0 GROUP BY 1
)
SELECT a.track_guid, b.human_best, b.ai_best, coalesce(w.races, 0) AS races, coalesce(w.ai_wins, 0) AS ai_wins,
       coalesce(w.ai_wins, 0) / CASE WHEN coalesce(w.races, 0) > 0 THEN w.races END AS ai_win_share
FROM (SELECT DISTINCT track_guid FROM tracks) a LEFT JOIN best b ON b.track_guid = a.track_guid
LEFT JOIN wins w ON w.track_guid = a.track_guid
"""

_LD, _LC, _LF = LAP_DETAILS_SQL, LOG_COMPOUNDS_SQL, LOG_MAX_FUEL_SQL

_TRACKED = """
, tracked AS (
  SELECT ld.*, ev.track_guid, lc.name AS compound_name,
         ld.lap > 1 AND NOT ld.is_inlap AND NOT ld.is_outlap AS clean
  FROM ld JOIN ev ON ev.race_id = ld.race_id
  LEFT JOIN lc ON lc.race_id = ld.race_id AND lc.compound = ld.tire_compound_fitted
  WHERE ev.track_guid IS NOT NULL
)
"""

COMPOUND_PERFORMANCE_SQL = _with(ld=_LD, lc=_LC, ev=EVENT_SUMMARY_SQL).rstrip() + _TRACKED + """
SELECT track_guid, compound_name, count(*) AS laps, avg(lap_time) AS mean_lap_time, avg(tire_used) AS mean_tire_used,
       avg(tire_perc_start - tire_perc_end) AS mean_wear_pct
FROM tracked WHERE clean GROUP BY 1, 2
"""

FUEL_PER_LAP_SQL = _with(ld=_LD, lc=_LC, ev=EVENT_SUMMARY_SQL, lf=_LF).rstrip() + _TRACKED + """
SELECT track_guid, count(*) AS laps, avg(fuel_perc_start - fuel_perc_end) AS mean_fuel_pct,
       max(fuel_perc_start - fuel_perc_end) AS max_fuel_pct
FROM tracked t JOIN lf ON lf.race_id = t.race_id AND lf.max_fuel > 0
WHERE clean GROUP BY 1
"""

PIT_LANE_LOSS_SQL = _with(ld=_LD, lc=_LC, ev=EVENT_SUMMARY_SQL).rstrip() + _TRACKED + """
, per AS (
  SELECT track_guid, count(*) FILTER (WHERE is_inlap) AS inlaps, count(*) FILTER (WHERE is_outlap) AS outlaps,
         avg(lap_time) FILTER (WHERE clean) AS normal_mean, avg(lap_time) FILTER (WHERE is_inlap) AS inlap_mean,
         avg(lap_time) FILTER (WHERE is_outlap) AS outlap_mean
  FROM tracked GROUP BY 1
)
SELECT *, inlap_mean + outlap_mean - 2 * normal_mean AS pit_loss FROM per WHERE inlaps > 0 OR outlaps > 0
"""

LAP_STATS_ROLLUP_SQL = _with(ld=_LD, lc=_LC, ev=EVENT_SUMMARY_SQL).rstrip() + _TRACKED + """
SELECT CASE grouping(track_guid, compound_name) WHEN 0 THEN 'track_compound' WHEN 1 THEN 'track' ELSE 'all' END
         AS level,
       track_guid, compound_name, count(*) AS laps, avg(lap_time) AS mean_lap_time, min(lap_time) AS min_lap_time,
       count(*) FILTER (WHERE is_inlap) AS inlaps
FROM tracked GROUP BY ROLLUP (track_guid, compound_name)
"""

RACE_RECONCILE_SQL = _with(lr=LAP_RESULTS_SQL, ld=_LD) + """
, j AS (SELECT race_id, driver_index AS driver, lap, CAST(round(lap_time * 1e4) AS BIGINT) AS jt FROM lr)
, g AS (SELECT race_id, driver_id AS driver, lap, time_end - time_start AS gt FROM ld)
, both_races AS (SELECT DISTINCT race_id FROM j INTERSECT SELECT DISTINCT race_id FROM g)
SELECT coalesce(j.race_id, g.race_id) AS race_id, coalesce(j.driver, g.driver) AS driver,
       coalesce(j.lap, g.lap) AS lap, j.jt / 1e4 AS json_lap_time, g.gt / 1e4 AS log_lap_time,
       j.jt - g.gt AS diff_ticks, coalesce(j.jt - g.gt = 0, false) AS agree
FROM (SELECT * FROM j WHERE race_id IN (SELECT race_id FROM both_races)) j
FULL JOIN (SELECT * FROM g WHERE race_id IN (SELECT race_id FROM both_races)) g
  ON j.race_id = g.race_id AND j.driver = g.driver AND j.lap = g.lap
"""

VEHICLE_USAGE_SQL = _with(ro=DRIVER_ROSTER_SQL, rr=RACE_RESULTS_SQL, lr=LAP_RESULTS_SQL, ev=EVENT_SUMMARY_SQL) + """
, won AS (SELECT DISTINCT race_id, driver_index FROM rr WHERE entry_order = 0)
, best AS (SELECT race_id, driver_index, min(lap_time) AS best FROM lr GROUP BY 1, 2)
SELECT ev.track_guid, ro.vehicle_guid, count(*) AS starts, count(won.race_id) AS wins, min(best.best) AS best_lap
FROM ro JOIN ev ON ev.race_id = ro.race_id
LEFT JOIN won ON won.race_id = ro.race_id AND won.driver_index = ro.driver_index
LEFT JOIN best ON best.race_id = ro.race_id AND best.driver_index = ro.driver_index
WHERE ev.track_guid IS NOT NULL AND ro.vehicle_guid IS NOT NULL GROUP BY 1, 2
"""

DRIVER_NAME_HISTORY_SQL = _with(ro=DRIVER_ROSTER_SQL, ev=EVENT_SUMMARY_SQL) + f"""
, h AS (
  SELECT ro.steam_id, ro.name, ro.race_id, TRY_CAST(ev.utc_start_time AS TIMESTAMPTZ) AS start
  FROM ro JOIN ev ON ev.race_id = ro.race_id
  WHERE {_HUMAN.replace('steam_id', 'ro.steam_id').replace('ai IS', 'ro.ai IS')}
), dated AS (SELECT * FROM h WHERE start IS NOT NULL)
, latest AS (SELECT steam_id, arg_max(race_id, (start, race_id)) AS latest_race FROM dated GROUP BY 1)
SELECT d.steam_id, d.name, min(start) AS first_seen, max(start) AS last_seen, count(DISTINCT race_id) AS races,
       bool_or(d.race_id = l.latest_race) AS is_current
FROM dated d JOIN latest l ON l.steam_id = d.steam_id WHERE d.name IS NOT NULL GROUP BY 1, 2
"""

TIRE_DEGRADATION_SQL = _with(ld=_LD, lc=_LC, ev=EVENT_SUMMARY_SQL) + """
, firsts AS (SELECT *, min(lap) OVER (PARTITION BY race_id, driver_id) AS first_row_lap FROM ld)
, numbered AS (
  SELECT *, sum(CASE WHEN is_outlap OR lap = first_row_lap THEN 1 ELSE 0 END)
              OVER (PARTITION BY race_id, driver_id ORDER BY lap ROWS UNBOUNDED PRECEDING) AS stint
  FROM firsts
), aged AS (
  SELECT *, lap - min(lap) OVER (PARTITION BY race_id, driver_id, stint) + 1 AS tire_age,
         arg_min(tire_compound_fitted, lap) OVER (PARTITION BY race_id, driver_id, stint) AS stint_compound
  FROM numbered
), rows AS (
  SELECT a.*, ev.track_guid, lc.name AS compound_name
  FROM aged a JOIN ev ON ev.race_id = a.race_id
  LEFT JOIN lc ON lc.race_id = a.race_id AND lc.compound = a.stint_compound
  WHERE ev.track_guid IS NOT NULL AND a.lap > 1 AND NOT a.is_inlap AND NOT a.is_outlap
)
SELECT track_guid, compound_name, count(*) AS points,
       CASE WHEN count(DISTINCT tire_age) >= 2 THEN regr_slope(lap_time, tire_age) END AS slope,
       CASE WHEN count(DISTINCT tire_age) >= 2 THEN regr_intercept(lap_time, tire_age) END AS intercept
FROM rows GROUP BY 1, 2
"""

QUALITY_REPORT_SQL = r"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn FROM deliveries
), cur AS (
  SELECT regexp_replace(path, '(\.details\.log|\.json)$', '') AS race_id, kind, delivery_id, server
  FROM latest WHERE rn = 1 AND action = 'put'
), validation AS (""" + VALIDATE_RACE_JSON_SQL + """), rejects AS (""" + LOG_REJECTS_SQL + """
), files AS (
  SELECT server, count(*) FILTER (WHERE kind = 'json') AS json_files,
         count(*) FILTER (WHERE kind = 'json' AND v.status <> 'ok') AS bad_json,
         count(*) FILTER (WHERE kind = 'log') AS log_files
  FROM cur LEFT JOIN validation v ON v.delivery_id = cur.delivery_id GROUP BY server
), rej AS (
  SELECT c.server, count(*) AS rejected_lines FROM rejects r JOIN cur c ON c.race_id = r.race_id AND c.kind = 'log'
  GROUP BY c.server
), races AS (
  SELECT race_id, coalesce(max(server) FILTER (WHERE kind = 'json'), max(server) FILTER (WHERE kind = 'log')) AS server,
         count(*) FILTER (WHERE kind = 'json') > 0 AND count(*) FILTER (WHERE kind = 'log') > 0 AS complete
  FROM cur GROUP BY race_id
), inc AS (SELECT server, count(*) AS incomplete_races FROM races WHERE NOT complete GROUP BY server)
SELECT f.server, f.json_files, f.bad_json, f.log_files, coalesce(rej.rejected_lines, 0) AS rejected_lines,
       coalesce(inc.incomplete_races, 0) AS incomplete_races
FROM files f LEFT JOIN rej ON rej.server = f.server LEFT JOIN inc ON inc.server = f.server
"""
