"""Reference SQL (DuckDB dialect) for log parsing, used to test the Spark plans.

The statements run over views named after the landing tables (race_log, deliveries) and
state the line, section and reject rules independently of the Spark implementation.
"""

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _bad_int(i: int) -> str:
    """Token i (1-based) is not an integer that fits 64 bits."""
    return f"NOT coalesce(regexp_full_match(t[{i}], '{_INT}') AND TRY_CAST(t[{i}] AS BIGINT) IS NOT NULL, false)"


def _bad_dec(i: int) -> str:
    return f"NOT coalesce(regexp_full_match(t[{i}], '{_DEC}'), false)"


def _any(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


CURRENT_LOG_LINES_SQL = r"""
WITH latest AS (
  SELECT path, delivery_id, action,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), files AS (
  SELECT DISTINCT regexp_replace(r.path, '(\.details\.log|\.json)$', '') AS race_id, r.content
  FROM race_log r JOIN latest l ON l.delivery_id = r.delivery_id AND l.rn = 1 AND l.action = 'put'
), parts AS (
  SELECT race_id, content, string_split(content, chr(10)) AS p FROM files
), lines AS (
  SELECT race_id, CAST(i AS BIGINT) AS line_no, regexp_replace(p[i], '\r$', '') AS line
  FROM parts, range(1, len(p) + 1 - CASE WHEN len(p) > 1 AND suffix(content, chr(10)) THEN 1 ELSE 0 END) r(i)
)
"""

LOG_LINES_SQL = CURRENT_LOG_LINES_SQL + "SELECT race_id, line_no, line FROM lines"

_CLASSIFIED = r"""
, stripped AS (
  SELECT race_id, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM lines
), marked AS (
  SELECT *,
         min(CASE WHEN starts_with(text, 'Events') THEN line_no END) OVER (PARTITION BY race_id) AS events_at,
         last_value(CASE WHEN starts_with(text, 'PlayerCount') THEN 'players'
                         WHEN starts_with(text, 'TireCompoundCount') THEN 'tires' END IGNORE NULLS)
           OVER (PARTITION BY race_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hs
  FROM stripped
), sections AS (
  SELECT race_id, line_no, text, regexp_split_to_array(text, '\s+') AS t,
         CASE WHEN text = '' OR starts_with(text, '#') THEN NULL
              WHEN events_at IS NULL OR line_no < events_at THEN
                CASE WHEN starts_with(text, 'PlayerCount') OR starts_with(text, 'TireCompoundCount') THEN NULL
                     WHEN starts_with(text, 'MaxFuel') THEN 'max_fuel' ELSE hs END
              WHEN starts_with(text, 'Events') THEN NULL
              ELSE 'events' END AS section
  FROM marked
), classified AS (
  SELECT *, CASE
    WHEN section IN ('players', 'tires') AND len(t) < 4 THEN 'too_few_tokens'
    WHEN section = 'players' AND """ + _bad_int(1) + """ THEN 'bad_number'
    WHEN section = 'tires' AND """ + _any(_bad_int(1), _bad_dec(3), _bad_dec(4)) + """ THEN 'bad_number'
    WHEN section = 'events' AND len(t) < 8 THEN 'too_few_tokens'
    WHEN section = 'events' AND """ + _any(_bad_int(1), _bad_int(3), _bad_int(4), _bad_dec(5), _bad_dec(6),
                                           _bad_int(7), _bad_int(8)) + """ THEN 'bad_number'
    WHEN section = 'max_fuel' AND len(t) >= 2 AND """ + _bad_dec(2) + """ THEN 'bad_number'
  END AS reason
  FROM sections
)
"""

LOG_SECTIONS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + """
SELECT race_id, line_no, section, text AS line FROM classified WHERE section IN ('players', 'tires', 'events')
"""

LOG_REJECTS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + """
SELECT race_id, line_no, section, reason, text AS line FROM classified WHERE reason IS NOT NULL
"""

LOG_COMPOUNDS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + """
, tires AS (
  SELECT race_id, CAST(t[1] AS BIGINT) AS compound, t[2] AS name, CAST(t[3] AS DOUBLE) AS max_wear,
         CAST(t[4] AS DOUBLE) AS max_performance,
         row_number() OVER (PARTITION BY race_id, CAST(t[1] AS BIGINT) ORDER BY line_no DESC) AS rn
  FROM classified WHERE section = 'tires' AND reason IS NULL
)
SELECT race_id, compound, name, max_wear, max_performance FROM tires WHERE rn = 1
"""

LOG_MAX_FUEL_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + """
, valued AS (
  SELECT race_id, CAST(t[2] AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY race_id ORDER BY line_no DESC) AS rn
  FROM classified WHERE section = 'max_fuel' AND reason IS NULL AND len(t) >= 2
), races AS (SELECT DISTINCT race_id FROM lines)
SELECT r.race_id, v.v AS max_fuel, CASE WHEN v.v > 0 THEN v.v ELSE 1.0 END AS fuel_divisor
FROM races r LEFT JOIN valued v ON v.race_id = r.race_id AND v.rn = 1
"""

_TELEMETRY = """
, compounds AS (
  SELECT race_id, compound, max_wear FROM (
    SELECT race_id, CAST(t[1] AS BIGINT) AS compound, CAST(t[3] AS DOUBLE) AS max_wear,
           row_number() OVER (PARTITION BY race_id, CAST(t[1] AS BIGINT) ORDER BY line_no DESC) AS rn
    FROM classified WHERE section = 'tires' AND reason IS NULL) WHERE rn = 1
), fuel AS (
  SELECT race_id, CASE WHEN v > 0 THEN v ELSE 1.0 END AS fuel_divisor FROM (
    SELECT race_id, CAST(t[2] AS DOUBLE) AS v, row_number() OVER (PARTITION BY race_id ORDER BY line_no DESC) AS rn
    FROM classified WHERE section = 'max_fuel' AND reason IS NULL AND len(t) >= 2) WHERE rn = 1
), ev AS (
  SELECT race_id, line_no, CAST(t[1] AS BIGINT) AS time, t[2] AS type, CAST(t[3] AS BIGINT) AS driver_id,
         CAST(t[4] AS BIGINT) AS laps, CAST(t[5] AS DOUBLE) AS fuel, CAST(t[6] AS DOUBLE) AS tire_wear,
         CAST(t[7] AS BIGINT) AS tire_compound, CAST(t[8] AS BIGINT) AS hit_points,
         row_number() OVER (PARTITION BY race_id ORDER BY line_no) - 1 AS seq
  FROM classified WHERE section = 'events' AND reason IS NULL
), telemetry AS (
  SELECT e.race_id, CAST(e.seq AS BIGINT) AS seq, e.line_no, e.time, e.type, e.driver_id, e.laps, e.fuel,
         e.tire_wear, e.tire_compound, e.hit_points, c.max_wear,
         100 - e.tire_wear / CASE WHEN c.max_wear <> 0 THEN c.max_wear END * 100 AS tire_percentage,
         e.fuel / coalesce(f.fuel_divisor, 1.0) * 100 AS fuel_percentage,
         e.hit_points / 100.0 AS health,
         CAST(row_number() OVER (PARTITION BY e.race_id ORDER BY e.time, e.seq) AS BIGINT) AS event_order
  FROM ev e LEFT JOIN compounds c ON c.race_id = e.race_id AND c.compound = e.tire_compound
            LEFT JOIN fuel f ON f.race_id = e.race_id
)
"""

TELEMETRY_EVENTS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + "SELECT * FROM telemetry"

START_GRID_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + """
SELECT race_id, driver_id, max(seq) + 1 AS start_position FROM telemetry WHERE type = 'Start'
GROUP BY race_id, driver_id
"""

BEST_LAP_TIME_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + """
, gaps AS (
  SELECT race_id, time - lag(time) OVER (PARTITION BY race_id, driver_id ORDER BY time, seq) AS gap
  FROM telemetry WHERE type = 'Lap'
), best AS (SELECT race_id, min(gap) AS best FROM gaps GROUP BY race_id)
SELECT r.race_id, CAST(coalesce(b.best, 200000) AS BIGINT) AS best_lap_ticks,
       coalesce(b.best, 200000) / 1e4 AS best_lap_time
FROM (SELECT DISTINCT race_id FROM lines) r LEFT JOIN best b ON b.race_id = r.race_id
"""

DAMAGE_EVENTS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + """
, prev AS (
  SELECT race_id, driver_id, seq, time, laps, hit_points AS hp_after,
         lag(hit_points) OVER (PARTITION BY race_id, driver_id ORDER BY time, seq) AS hp_before
  FROM telemetry
)
SELECT race_id, driver_id, seq, time, laps, hp_before, hp_after, hp_before - hp_after AS damage,
       hp_after / 100.0 AS health_after
FROM prev WHERE hp_after < hp_before
"""

_LAPS = """
, kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, laps ORDER BY time DESC, seq DESC) AS rn
    FROM telemetry WHERE type NOT IN ('PitIn', 'PitOut')) WHERE rn = 1
), windows AS (
  SELECT o.race_id, o.driver_id, o.laps + 1 AS lap, o.time AS time_start, c.time AS time_end,
         o.tire_compound, o.tire_wear AS tire_wear_start, c.tire_wear AS tire_wear_end,
         o.tire_percentage AS tire_perc_start, c.tire_percentage AS tire_perc_end,
         o.fuel AS fuel_start, c.fuel AS fuel_end, o.fuel_percentage AS fuel_perc_start,
         c.fuel_percentage AS fuel_perc_end, o.hit_points AS hit_points_start, c.hit_points AS hit_points_end
  FROM kept o LEFT JOIN kept c ON c.race_id = o.race_id AND c.driver_id = o.driver_id AND c.laps = o.laps + 1
                              AND (c.time > o.time OR (c.time = o.time AND c.seq > o.seq))
), assigned AS (
  SELECT p.*, w.time_start AS w_start, w.time_end AS w_end,
         CASE WHEN w.time_end IS NOT NULL THEN (w.time_end - p.time) < (p.time - w.time_start) END AS before_line
  FROM telemetry p LEFT JOIN windows w ON w.race_id = p.race_id AND w.driver_id = p.driver_id AND w.lap = p.laps + 1
  WHERE p.type IN ('PitIn', 'PitOut')
), charged AS (
  SELECT *, CASE WHEN before_line IS NULL THEN NULL
                 ELSE laps + CASE WHEN before_line THEN 1 ELSE 0 END + CASE WHEN type = 'PitOut' THEN 1 ELSE 0 END
            END AS raw_target
  FROM assigned
), pit_status AS (
  SELECT race_id, seq, driver_id, type, time, laps, before_line,
         CASE WHEN raw_target <> 0 THEN raw_target END AS target_lap,
         CASE WHEN before_line IS NULL THEN 'open_lap' WHEN raw_target = 0 THEN 'lap_zero' ELSE 'ok' END AS status,
         tire_compound, tire_wear, tire_percentage, fuel, fuel_percentage, hit_points
  FROM charged
), pin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, target_lap ORDER BY time DESC, seq DESC) AS rn
                 FROM pit_status WHERE status = 'ok' AND type = 'PitIn') WHERE rn = 1
), pout AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, target_lap ORDER BY time DESC, seq DESC) AS rn
                 FROM pit_status WHERE status = 'ok' AND type = 'PitOut') WHERE rn = 1
), grid AS (
  SELECT race_id, driver_id, max(seq) + 1 AS grid FROM telemetry WHERE type = 'Start' GROUP BY race_id, driver_id
), overridden AS (
  SELECT w.race_id, w.driver_id, w.lap, w.time_start, w.time_end, w.tire_compound AS tire_compound_start,
         CASE WHEN po.seq IS NOT NULL THEN po.tire_compound ELSE w.tire_compound END AS tire_compound_fitted,
         CASE WHEN po.seq IS NOT NULL THEN po.tire_wear ELSE w.tire_wear_start END AS tire_wear_start,
         CASE WHEN pi.seq IS NOT NULL THEN pi.tire_wear ELSE w.tire_wear_end END AS tire_wear_end,
         CASE WHEN po.seq IS NOT NULL THEN po.tire_percentage ELSE w.tire_perc_start END AS tire_perc_start,
         CASE WHEN pi.seq IS NOT NULL THEN pi.tire_percentage ELSE w.tire_perc_end END AS tire_perc_end,
         CASE WHEN po.seq IS NOT NULL THEN po.fuel ELSE w.fuel_start END AS fuel_used_start,
         CASE WHEN pi.seq IS NOT NULL THEN pi.fuel ELSE w.fuel_end END AS fuel_used_end,
         CASE WHEN po.seq IS NOT NULL THEN po.fuel_percentage ELSE w.fuel_perc_start END AS fuel_perc_start,
         CASE WHEN pi.seq IS NOT NULL THEN pi.fuel_percentage ELSE w.fuel_perc_end END AS fuel_perc_end,
         CASE WHEN po.seq IS NOT NULL THEN po.hit_points ELSE w.hit_points_start END AS hit_points_start,
         CASE WHEN pi.seq IS NOT NULL THEN pi.hit_points ELSE w.hit_points_end END AS hit_points_end,
         pi.seq IS NOT NULL AS is_inlap, po.seq IS NOT NULL AS is_outlap, g.grid
  FROM windows w
  LEFT JOIN pin pi ON pi.race_id = w.race_id AND pi.driver_id = w.driver_id AND pi.target_lap = w.lap
  LEFT JOIN pout po ON po.race_id = w.race_id AND po.driver_id = w.driver_id AND po.target_lap = w.lap
  LEFT JOIN grid g ON g.race_id = w.race_id AND g.driver_id = w.driver_id
  WHERE w.time_end IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_id, lap ORDER BY time_end) AS BIGINT) AS position_end FROM overridden
)
"""

LAP_WINDOWS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + _LAPS + """
SELECT race_id, driver_id, lap, time_start, time_end, tire_compound, tire_wear_start, tire_wear_end,
       tire_perc_start, tire_perc_end, fuel_start, fuel_end, fuel_perc_start, fuel_perc_end, hit_points_start,
       hit_points_end
FROM windows
"""

PIT_LAP_ASSIGNMENT_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + _LAPS + """
SELECT race_id, seq, driver_id, type, time, laps, before_line, target_lap, status FROM pit_status
"""

LAP_DETAILS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + _LAPS + """
SELECT race_id, driver_id, lap, time_start, time_end, tire_compound_start, tire_compound_fitted,
       tire_wear_start, tire_wear_end, tire_perc_start, tire_perc_end, fuel_used_start, fuel_used_end,
       fuel_perc_start, fuel_perc_end, hit_points_start, hit_points_end, is_inlap, is_outlap,
       (tire_perc_start + tire_perc_end) / 2 AS tire_perc_avg, (fuel_perc_start + fuel_perc_end) / 2 AS fuel_perc_avg,
       (hit_points_start + hit_points_end) / 2.0 AS hit_points_avg, fuel_used_start - fuel_used_end AS fuel_used,
       tire_wear_end - tire_wear_start AS tire_used, (time_end - time_start) / 1e4 AS lap_time,
       CASE WHEN lap = 1 THEN grid
            ELSE lag(position_end) OVER (PARTITION BY race_id, driver_id ORDER BY lap) END AS position_start,
       position_end
FROM ranked
"""

PIT_STOPS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + """
, pits AS (
  SELECT *, lead(type) OVER w AS n_type, lead(seq) OVER w AS n_seq, lead(time) OVER w AS n_time,
         lead(fuel) OVER w AS n_fuel, lead(tire_compound) OVER w AS n_compound, lead(tire_wear) OVER w AS n_wear,
         lead(hit_points) OVER w AS n_hp
  FROM telemetry WHERE type IN ('PitIn', 'PitOut')
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY time, seq)
)
SELECT race_id, driver_id, seq AS pit_in_seq, time AS time_in,
       CASE WHEN n_type = 'PitOut' THEN n_seq END AS pit_out_seq,
       CASE WHEN n_type = 'PitOut' THEN n_time END AS time_out,
       CASE WHEN n_type = 'PitOut' THEN (n_time - time) / 1e4 END AS stop_time,
       CASE WHEN n_type = 'PitOut' THEN n_fuel - fuel END AS fuel_added,
       tire_compound AS compound_in, CASE WHEN n_type = 'PitOut' THEN n_compound END AS compound_out,
       tire_wear AS wear_in, CASE WHEN n_type = 'PitOut' THEN n_wear END AS wear_out,
       hit_points AS hp_in, CASE WHEN n_type = 'PitOut' THEN n_hp END AS hp_out
FROM pits WHERE type = 'PitIn'
"""

_DETAILS = _LAPS + """
, details AS (
  SELECT *, (time_end - time_start) / 1e4 AS lap_time, tire_wear_end - tire_wear_start AS tire_used,
         fuel_used_start - fuel_used_end AS fuel_used
  FROM ranked
)
"""

STINT_SUMMARY_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + _DETAILS + """
, firsts AS (
  SELECT *, min(lap) OVER (PARTITION BY race_id, driver_id) AS first_lap FROM details
), stints AS (
  SELECT *, sum(CASE WHEN is_outlap OR lap = first_lap THEN 1 ELSE 0 END)
              OVER (PARTITION BY race_id, driver_id ORDER BY lap ROWS UNBOUNDED PRECEDING) AS stint
  FROM firsts
)
SELECT race_id, driver_id, CAST(stint AS BIGINT) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, arg_min(tire_compound_fitted, lap) AS compound, avg(lap_time) AS mean_lap_time,
       sum(tire_used) AS tire_used, sum(fuel_used) AS fuel_used
FROM stints GROUP BY race_id, driver_id, stint
"""

LAP_CONSISTENCY_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + _TELEMETRY + _DETAILS + """
SELECT race_id, driver_id, count(*) AS laps, avg(lap_time) AS mean_lap_time, stddev_samp(lap_time) AS stddev_lap_time,
       stddev_samp(lap_time) / avg(lap_time) AS cv, min(lap_time) AS best_lap_time
FROM details WHERE lap > 1 AND NOT is_inlap AND NOT is_outlap GROUP BY race_id, driver_id
"""

LOG_DRIVERS_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + r"""
, p AS (
  SELECT race_id, line_no, t, text,
         regexp_extract(text, '^\S+\s+\S+\s+\S+\s+\S+\s+(.*)$', 1) AS after4,
         regexp_replace(regexp_replace(regexp_extract(text, '^\S+\s+\S+\s+\S+\s+(.*)$', 1), '^\[[^\]]*\]', ''),
                        '^\s+|\s+$', '', 'g') AS full_text
  FROM classified WHERE section = 'players' AND reason IS NULL
)
SELECT race_id, line_no, CAST(t[1] AS BIGINT) AS driver_id, t[2] AS steam_id,
       CASE WHEN starts_with(t[4], '[') THEN t[4] ELSE '' END AS team,
       CASE WHEN starts_with(t[4], '[') THEN nullif(after4, '') ELSE t[4] END AS name,
       nullif(full_text, '') AS full_name
FROM p
"""

VALIDATE_RACE_LOG_SQL = CURRENT_LOG_LINES_SQL + _CLASSIFIED + """
SELECT race_id,
       bool_or((events_at IS NULL OR line_no < events_at) AND starts_with(text, 'PlayerCount')) AS has_players,
       bool_or((events_at IS NULL OR line_no < events_at) AND starts_with(text, 'TireCompoundCount')) AS has_tires,
       bool_or(events_at IS NOT NULL) AS has_events,
       count(*) FILTER (WHERE section = 'players' AND reason IS NULL) AS player_lines,
       count(*) FILTER (WHERE section = 'tires' AND reason IS NULL) AS compound_lines,
       count(*) FILTER (WHERE section = 'events' AND reason IS NULL) AS event_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
FROM classified JOIN (SELECT DISTINCT race_id, events_at FROM marked) USING (race_id)
GROUP BY race_id
"""
