"""Reference SQL (DuckDB dialect) for the race-document tables, used to test the Spark plans.

The statements run over views named after the landing tables (race_json, deliveries). They
state each table's meaning independently of the Spark implementation: current versions by
ledger order, copies collapsed, only texts that are one JSON object, JSON values of another
type read as null.
"""


def _int(path: str, doc: str = "j") -> str:
    """A JSON integer at ``path`` as BIGINT, null for any other JSON type."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, '{path}') AS BIGINT) END")


def _str(path: str, doc: str = "j") -> str:
    """A JSON scalar at ``path`` as text (strings unquoted), null for objects, arrays and null."""
    return (f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END")


def _bool(path: str, doc: str = "j") -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN CAST(json_extract({doc}, '{path}') AS BOOLEAN) END"


def _len(path: str, doc: str = "j") -> str:
    return (f"CAST(CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN json_array_length({doc}, '{path}') "
            f"ELSE 0 END AS BIGINT)")


# Current, readable race documents: one row per race with its text j.
CURRENT_DOCUMENTS_SQL = r"""
WITH latest AS (
  SELECT path, delivery_id, action,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), texts AS (
  SELECT DISTINCT regexp_replace(r.path, '(\.details\.log|\.json)$', '') AS race_id,
         regexp_replace(r.content, '^\x{FEFF}', '') AS j
  FROM race_json r JOIN latest l ON l.delivery_id = r.delivery_id AND l.rn = 1 AND l.action = 'put'
), docs AS (
  SELECT race_id, j FROM texts WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)
"""

EVENT_SUMMARY_SQL = CURRENT_DOCUMENTS_SQL + f"""
SELECT race_id, {_str('$.utcStartTime')} AS utc_start_time, {_str('$.host')} AS host,
       {_str('$.eventType')} AS event_type, {_str('$.level.name')} AS track_name,
       {_str('$.level.guid')} AS track_guid, {_str('$.level.makerId')} AS track_maker_id,
       {_str('$.level.levelType')} AS track_type, {_str('$.finishedState')} AS finished_state,
       {_int('$.raceStats.maxLaps')} AS max_laps,
       {_int('$.raceStats.maxTimeWithoutStartTime')} AS max_time_without_start_time,
       {_int('$.raceStats.startTime')} AS start_time, {_bool('$.raceStats.hotlapping')} AS hotlapping,
       CAST({_len('$.players')} AS BIGINT) AS participants
FROM docs
"""

DRIVER_ROSTER_SQL = CURRENT_DOCUMENTS_SQL + f"""
, players AS (
  SELECT race_id, i AS driver_index, json_extract(j, '$.players[' || i || ']') AS p
  FROM docs, range({_len('$.players')}) t(i)
)
SELECT race_id, driver_index, {_int('$.player.localIndex', 'p')} AS local_index,
       {_str('$.player.name', 'p')} AS name, {_str('$.player.id', 'p')} AS steam_id,
       {_bool('$.player.ai', 'p')} AS ai, {_str('$.player.clan', 'p')} AS clan,
       {_str('$.player.flag', 'p')} AS flag, {_str('$.vehicle.name', 'p')} AS vehicle_name,
       {_str('$.vehicle.guid', 'p')} AS vehicle_guid, {_int('$.startPosition', 'p')} AS start_position
FROM players
"""

RACE_RESULTS_SQL = CURRENT_DOCUMENTS_SQL + f"""
, entries AS (
  SELECT race_id, i AS entry_order, json_extract(j, '$.raceStats.raceRanking.entries[' || i || ']') AS e
  FROM docs, range({_len('$.raceStats.raceRanking.entries')}) t(i)
)
SELECT race_id, entry_order, {_int('$.playerIndex', 'e')} AS driver_index,
       {_int('$.time', 'e')} / 1e4 AS finish_time, {_int('$.lapsCompleted', 'e')} AS laps_completed,
       {_int('$.lastCheckpoint', 'e')} AS last_checkpoint
FROM entries
"""

FASTEST_LAPS_SQL = CURRENT_DOCUMENTS_SQL + f"""
, entries AS (
  SELECT race_id, json_extract(j, '$.raceStats.lapRanking.entries[' || i || ']') AS e
  FROM docs, range({_len('$.raceStats.lapRanking.entries')}) t(i)
), typed AS (
  SELECT race_id, {_int('$.playerIndex', 'e')} AS driver_index, {_int('$.lap', 'e')} AS lap,
         {_int('$.time', 'e')} AS ticks, {_int('$.cFlags', 'e')} AS c_flag
  FROM entries
)
SELECT race_id, driver_index, lap, ticks / 1e4 AS lap_time, c_flag,
       (c_flag & 1) <> 0 AS had_collision, (c_flag & 2) <> 0 AS had_draft,
       CAST(dense_rank() OVER (PARTITION BY race_id ORDER BY ticks NULLS LAST) AS BIGINT) AS position
FROM typed
"""

# Checkpoint crossings shared by the lap statements: race_id, driver_index, lap, lap_c_flag,
# cp, tick, sectors (JSON text of sectorToCheckpoint).
_CROSSINGS = f"""
, drivers AS (
  SELECT race_id, j, d AS driver_index FROM docs, range({_len('$.raceStats.playerStats')}) t(d)
), laps AS (
  SELECT race_id, j, driver_index, e AS lap0,
         json_extract(j, '$.raceStats.playerStats[' || driver_index || '].checkpointTimes[' || e || ']') AS entry
  FROM drivers, range({_len("$.raceStats.playerStats[' || driver_index || '].checkpointTimes")}) t(e)
), crossings AS (
  SELECT race_id, j, driver_index, lap0 + 1 AS lap, {_int('$.cFlags', 'entry')} AS lap_c_flag, c AS cp,
         {_int("$.times[' || c || ']", 'entry')} AS tick
  FROM laps, range({_len('$.times', 'entry')}) t(c)
)
"""

CHECKPOINT_TIMES_SQL = CURRENT_DOCUMENTS_SQL + _CROSSINGS + """
SELECT race_id, driver_index, lap, lap_c_flag, cp,
       coalesce(list_contains(CAST(json_extract(j, '$.raceStats.checkpoints.sectorToCheckpoint') AS BIGINT[]), cp),
                false) AS is_sector,
       tick / 1e4 AS cp_time,
       CAST(dense_rank() OVER (PARTITION BY race_id, lap, cp ORDER BY tick NULLS LAST) AS BIGINT) AS position
FROM crossings
"""

LAP_RESULTS_SQL = CURRENT_DOCUMENTS_SQL + _CROSSINGS + f"""
, elapsed AS (
  SELECT *, tick - first_value(tick) OVER (PARTITION BY race_id, driver_index ORDER BY lap, cp) AS el
  FROM crossings
), ends AS (
  SELECT race_id, driver_index, lap - 1 AS lap, el, lap_c_flag AS c_flag,
         {_int("$.raceStats.playerStats[' || driver_index || '].checkpointTimes[' || (lap - 2) || '].cFlags")}
           AS own_c_flag,
         {_int("$.players[' || driver_index || '].startPosition")} AS start_position
  FROM elapsed WHERE cp = 0 AND el <> 0
), ranked AS (
  SELECT *, coalesce(lag(el) OVER (PARTITION BY race_id, driver_index ORDER BY lap), 0) AS prev,
         CAST(dense_rank() OVER (PARTITION BY race_id, lap ORDER BY el NULLS LAST) AS BIGINT) AS position_end
  FROM ends
)
SELECT race_id, driver_index, lap, (el - prev) / 1e4 AS lap_time, c_flag, own_c_flag,
       prev / 1e4 AS time_start, el / 1e4 AS time_end,
       coalesce(lag(position_end) OVER (PARTITION BY race_id, driver_index ORDER BY lap), start_position)
         AS position_start,
       position_end
FROM ranked
"""

_SECTOR_SPLITS = f"""
, drivers AS (
  SELECT race_id, j, d AS driver_index FROM docs, range({_len('$.raceStats.playerStats')}) t(d)
), entries AS (
  SELECT race_id, driver_index, e + 1 AS lap,
         json_extract(j, '$.raceStats.playerStats[' || driver_index || '].checkpointTimes[' || e || '].times')
           AS times,
         {_int("$.raceStats.playerStats[' || driver_index || '].checkpointTimes[' || (e + 1) || '].times[0]")}
           AS next_line,
         list_sort(list_distinct(list_filter(coalesce(TRY_CAST(json_extract(j, '$.raceStats.checkpoints.sectorToCheckpoint')
           AS BIGINT[]), []), lambda x: x > 0))) AS cps
  FROM drivers, range({_len("$.raceStats.playerStats[' || driver_index || '].checkpointTimes")}) t(e)
), bounds AS (
  SELECT race_id, driver_index, lap,
         list_concat([TRY_CAST(json_extract(times, '$[0]') AS BIGINT)],
                     list_transform(cps, lambda c: TRY_CAST(json_extract(times, '$[' || c || ']') AS BIGINT)),
                     [next_line]) AS b
  FROM entries WHERE next_line IS NOT NULL
), splits AS (
  SELECT race_id, driver_index, lap, CAST(i - 1 AS BIGINT) AS sector, b[i + 1] - b[i] AS ticks, len(b) - 1 AS n_sectors
  FROM bounds, range(1, len(b)) r(i)
)
"""

SECTOR_TIMES_SQL = CURRENT_DOCUMENTS_SQL + _SECTOR_SPLITS + """
SELECT race_id, driver_index, lap, sector, ticks / 1e4 AS sector_time FROM splits WHERE ticks IS NOT NULL
"""

THEORETICAL_BEST_LAP_SQL = CURRENT_DOCUMENTS_SQL + _SECTOR_SPLITS + """
, s AS (SELECT * FROM splits WHERE ticks IS NOT NULL)
, per_lap AS (
  SELECT race_id, driver_index, lap, count(*) AS n, sum(ticks) AS lap_ticks, any_value(n_sectors) AS n_sectors
  FROM s GROUP BY 1, 2, 3
), best AS (
  SELECT race_id, driver_index, min(lap_ticks) FILTER (WHERE n = n_sectors) AS best_ticks,
         any_value(n_sectors) AS n_sectors FROM per_lap GROUP BY 1, 2
), sectors AS (
  SELECT race_id, driver_index, count(*) AS timed, sum(m) AS theo FROM (
    SELECT race_id, driver_index, sector, min(ticks) AS m FROM s GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT b.race_id, b.driver_index, b.best_ticks / 1e4 AS best_lap,
       CASE WHEN b.best_ticks IS NOT NULL AND x.timed = b.n_sectors THEN x.theo END / 1e4 AS theoretical_best,
       (b.best_ticks - CASE WHEN b.best_ticks IS NOT NULL AND x.timed = b.n_sectors THEN x.theo END) / 1e4 AS gain
FROM best b LEFT JOIN sectors x ON x.race_id = b.race_id AND x.driver_index = b.driver_index
"""

VALIDATE_RACE_JSON_SQL = r"""
WITH latest AS (
  SELECT path, delivery_id,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), raw AS (
  SELECT DISTINCT delivery_id, path, regexp_replace(content, '^\x{FEFF}', '') AS text FROM race_json
), texts AS (
  SELECT delivery_id, path, json_valid(text) AS readable,
         CASE WHEN json_valid(text) THEN text ELSE '{}' END AS j
  FROM raw
), checked AS (
  SELECT t.delivery_id, t.path, coalesce(l.delivery_id = t.delivery_id, false) AS is_current,
         CASE WHEN NOT (readable AND json_type(j) = 'OBJECT') THEN 'unparsable'
              WHEN coalesce(json_type(j, '$.players'), '') <> 'ARRAY'
                OR coalesce(json_type(j, '$.raceStats.raceRanking.entries'), '') <> 'ARRAY'
                OR coalesce(json_type(j, '$.raceStats.playerStats'), '') <> 'ARRAY' THEN 'missing_fields'
              ELSE 'ok' END AS status, j
  FROM texts t LEFT JOIN latest l ON l.path = t.path AND l.rn = 1
)
SELECT delivery_id, path, is_current, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(j, '$.players') AS BIGINT) END AS players
FROM checked
"""
