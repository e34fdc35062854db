"""Runnable jobs: each reads the landing tables from one folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; ``data_dir`` holds
``race_json.parquet``, ``race_log.parquet`` and ``deliveries.parquet``. The jobs wire the
sources to the operators; the operators themselves take DataFrames and never paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import lasting_dir, work_dir

from pitwall.operators import car_state, laps, pits, results, telemetry
from pitwall.plans import careers, corrections, export, models, pace, quality, race_laps, ratings, standings, tires, tracks
from pitwall.plans import public_copies
from pitwall.plans import result_sheets as sheets
from pitwall.plans import track_activity as track_days
from pitwall.sources import ledger, race_json, race_log, tables, versioned
from pitwall.streaming import pipelines


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_json.race_docs(tables.race_json(spark, data_dir), tables.deliveries(spark, data_dir))


# --- ledger -------------------------------------------------------------------------------

def current_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current set of exported files: the latest put per path, withdrawn paths removed."""
    return ledger.current_exports(tables.deliveries(spark, data_dir)).select(*ledger.CURRENT_EXPORTS_COLUMNS)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths delivered more than once, with exact repeats told from changed re-exports."""
    return ledger.redelivered_files(tables.deliveries(spark, data_dir))


def race_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race's current JSON result and log matched by stem, with the missing half shown."""
    return ledger.race_pairing(tables.deliveries(spark, data_dir))


# --- race documents -------------------------------------------------------------------------

def validate_race_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readability and required structure of every delivered JSON file.

    Writes the result as table ``checks`` and the files that fail as table ``quarantine``.
    """
    checks = race_json.validate_race_json(tables.race_json(spark, data_dir), tables.deliveries(spark, data_dir))
    return export.write_checks(checks, out_dir or work_dir(spark, "json-checks"))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header row per current race document."""
    return results.event_summary(_docs(spark, data_dir))


def driver_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One roster row per player of each race."""
    return results.driver_roster(_docs(spark, data_dir))


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game's final classification per race."""
    return results.race_results(_docs(spark, data_dir))


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game's fastest-lap ranking per race, densely ranked."""
    return results.fastest_laps(_docs(spark, data_dir))


def checkpoint_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every checkpoint crossing with sector marks and positions."""
    return results.checkpoint_times(_docs(spark, data_dir))


def lap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap times and positions from checkpoint crossings."""
    return laps.lap_results(_docs(spark, data_dir))


def sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector times of every completed lap."""
    return laps.sector_times(_docs(spark, data_dir))


def theoretical_best_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best real lap against the sum of best sectors, per driver and race."""
    return laps.theoretical_best_lap(_docs(spark, data_dir))


# --- race logs ------------------------------------------------------------------------------

def _log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_log.log_files(tables.race_log(spark, data_dir), tables.deliveries(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_log.classify_lines(race_log.log_lines(_log_files(spark, data_dir)))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_log.telemetry_events(_classified(spark, data_dir))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines of every current log file."""
    return race_log.log_lines(_log_files(spark, data_dir)).select("race_id", "line_no", "line")


def log_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meaningful log lines tagged players, tires or events."""
    return race_log.log_sections(_classified(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed log lines with section and reason."""
    return race_log.log_rejects(_classified(spark, data_dir))


def validate_race_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current log file: sections found, lines accepted and rejected."""
    return race_log.validate_race_log(_classified(spark, data_dir))


def log_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's players section as a roster."""
    return race_log.log_drivers(_classified(spark, data_dir))


def log_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's tire compounds per declared index."""
    return race_log.log_compounds(_classified(spark, data_dir))


def log_max_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tank size per log file and the fuel-percentage divisor."""
    return race_log.log_max_fuel(_classified(spark, data_dir))


def telemetry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry events with percentages and time order."""
    return race_log.telemetry_events(_classified(spark, data_dir))


def start_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slots from Start events."""
    return telemetry.start_grid(_events(spark, data_dir))


def best_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest gap between consecutive Lap events per race."""
    classified = _classified(spark, data_dir)
    races = classified.select("race_id").distinct()
    return telemetry.best_lap_time(races, race_log.telemetry_events(classified))


def lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps from boundary events, before pit corrections."""
    return telemetry.lap_windows(_events(spark, data_dir))


def pit_lap_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lap every pit event is charged to."""
    return pits.pit_lap_assignment(_events(spark, data_dir))


def lap_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit-aware lap table from telemetry."""
    return pits.lap_details(_events(spark, data_dir))


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops: entry paired with exit."""
    return pits.pit_stops(_events(spark, data_dir))


def overlapping_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops of one race that overlapped in time."""
    return car_state.overlapping_pit_stops(pits.pit_stops(_events(spark, data_dir)))


def checkpoint_car_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel, tires and damage of each car at every checkpoint crossing."""
    return car_state.checkpoint_car_state(_docs(spark, data_dir), _events(spark, data_dir))


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints between pit stops per driver."""
    return pits.stint_summary(pits.lap_details(_events(spark, data_dir)))


def damage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss of hit points between consecutive events of a driver."""
    return telemetry.damage_events(_events(spark, data_dir))


# --- standings, careers, tracks ------------------------------------------------------------

class _RaceTables:
    """The flat JSON-derived tables of one folder, built from a single parse of the documents."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.docs = _docs(spark, data_dir)

    def events(self) -> DataFrame:
        return results.event_summary(self.docs)

    def roster(self) -> DataFrame:
        return results.driver_roster(self.docs)

    def results(self) -> DataFrame:
        return results.race_results(self.docs)

    def fastest(self) -> DataFrame:
        return results.fastest_laps(self.docs)

    def laps(self) -> DataFrame:
        return laps.lap_results(self.docs)

    def lap_ticks(self) -> DataFrame:
        return laps.lap_results_ticks(self.docs)


def collision_draft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision, draft and clean laps per driver and race."""
    return standings.collision_draft_stats(_RaceTables(spark, data_dir).laps())


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap to the leader and to the car ahead at the end of each lap."""
    return standings.gap_to_leader(_RaceTables(spark, data_dir).lap_ticks())


def laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps led per driver and race."""
    return standings.laps_led(_RaceTables(spark, data_dir).laps())


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions gained and lost lap by lap."""
    return standings.position_changes(_RaceTables(spark, data_dir).laps())


def grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slot against final classification."""
    t = _RaceTables(spark, data_dir)
    return standings.grid_vs_finish(t.results(), t.roster())


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner and winning margin of each race."""
    t = _RaceTables(spark, data_dir)
    return standings.race_winners(t.results(), t.roster(), t.events())


def retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers short of the race distance."""
    t = _RaceTables(spark, data_dir)
    return standings.retirements(t.results(), t.roster(), t.events())


def driver_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per human account."""
    t = _RaceTables(spark, data_dir)
    return careers.driver_career(t.roster(), t.results(), t.events(), t.fastest())


def driver_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names per account with first and last use."""
    t = _RaceTables(spark, data_dir)
    return careers.driver_name_history(t.roster(), t.events())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head records between human accounts."""
    t = _RaceTables(spark, data_dir)
    return careers.head_to_head(t.roster(), t.results())


def clan_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, starts and wins per clan."""
    t = _RaceTables(spark, data_dir)
    return careers.clan_standings(t.roster(), t.results())


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, starts and wins per country flag."""
    t = _RaceTables(spark, data_dir)
    return careers.country_stats(t.roster(), t.results())


def driver_form_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling five-race mean finishing position per human account."""
    t = _RaceTables(spark, data_dir)
    return careers.driver_form_rolling(t.roster(), t.results(), t.events())


def playing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how much each human account plays at a time."""
    t = _RaceTables(spark, data_dir)
    return careers.playing_sessions(t.roster(), t.results(), t.events())


def driver_rating_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Skill rating of every human account after each day it raced on.

    A ``state_dir`` that is used again keeps the days rated before.
    """
    t = _RaceTables(spark, data_dir)
    return ratings.driver_rating_history(t.roster(), t.results(), t.events(), state_dir or work_dir(spark, "ratings"))


def driver_rating_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rating of every human account after its last race, rated race by race."""
    t = _RaceTables(spark, data_dir)
    return ratings.driver_ratings(t.roster(), t.results(), t.events())


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of human accounts and how many still race in later months."""
    t = _RaceTables(spark, data_dir)
    return careers.driver_retention(t.roster(), t.events())


def track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest lap ever per track."""
    t = _RaceTables(spark, data_dir)
    return tracks.track_records(t.laps(), t.roster(), t.events())


def track_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten human accounts per track by personal best."""
    t = _RaceTables(spark, data_dir)
    return tracks.track_leaderboard(t.laps(), t.roster(), t.events())


def vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts, wins and best lap per vehicle and track."""
    t = _RaceTables(spark, data_dir)
    return tracks.vehicle_usage(t.roster(), t.results(), t.laps(), t.events())


def track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with latest attributes and usage span."""
    return tracks.track_catalog(_RaceTables(spark, data_dir).events())


def track_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps, drivers and lap times of every track over the four weeks up to each day."""
    t = _RaceTables(spark, data_dir)
    return track_days.track_activity(t.laps(), t.roster(), t.events(), work_dir(spark, "track-days"))


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races, tracks and participants per UTC day and event type."""
    return tracks.race_calendar(_RaceTables(spark, data_dir).events())


def lap_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lap-time percentiles per track."""
    t = _RaceTables(spark, data_dir)
    return tracks.lap_time_percentiles(t.laps(), t.events())


def lap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps far below the track's median lap time."""
    t = _RaceTables(spark, data_dir)
    return tracks.lap_outliers(t.laps(), t.events())


def ai_vs_human(spark: SparkSession, data_dir: str) -> DataFrame:
    """AI against human best laps and win share per track."""
    t = _RaceTables(spark, data_dir)
    return tracks.ai_vs_human(t.roster(), t.laps(), t.results(), t.events())


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct human drivers per track and month."""
    t = _RaceTables(spark, data_dir)
    return tracks.approx_distinct_drivers(t.roster(), t.events())


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing latency of JSON results per upload server."""
    t = _RaceTables(spark, data_dir)
    return tracks.delivery_latency(t.events(), ledger.current_exports(tables.deliveries(spark, data_dir)))


def driver_lookup(spark: SparkSession, data_dir: str, q: str = "an") -> DataFrame:
    """Race entries whose driver name contains the search text."""
    return quality.driver_lookup(_RaceTables(spark, data_dir).roster(), q)


# --- tires, fuel, pits ---------------------------------------------------------------------

class _LogTables:
    """The log-derived tables of one folder, built from a single split of the files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.classified = _classified(spark, data_dir)
        self._events = None

    def events(self) -> DataFrame:
        if self._events is None:
            self._events = race_log.telemetry_events(self.classified)
        return self._events

    def details(self) -> DataFrame:
        return pits.lap_details(self.events())

    def drivers(self) -> DataFrame:
        return race_log.log_drivers(self.classified)

    def compounds(self) -> DataFrame:
        return race_log.log_compounds(self.classified)

    def max_fuel(self) -> DataFrame:
        return race_log.log_max_fuel(self.classified)

    def rejects(self) -> DataFrame:
        return race_log.log_rejects(self.classified)


def lap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of clean lap times per driver and race."""
    return tires.lap_consistency(_LogTables(spark, data_dir).details())


def lap_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-time totals by track and compound with subtotals."""
    g = _LogTables(spark, data_dir)
    return tires.lap_stats_rollup(g.details(), _RaceTables(spark, data_dir).events(), g.compounds())


def compound_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace and wear per track and compound."""
    g = _LogTables(spark, data_dir)
    return tires.compound_performance(g.details(), _RaceTables(spark, data_dir).events(), g.compounds())


def tire_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-time growth per lap of tire age per track and compound."""
    g = _LogTables(spark, data_dir)
    return tires.tire_degradation(g.details(), _RaceTables(spark, data_dir).events(), g.compounds())


def fuel_per_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tank share used per clean lap per track."""
    g = _LogTables(spark, data_dir)
    return tires.fuel_per_lap(g.details(), _RaceTables(spark, data_dir).events(), g.max_fuel())


def pit_lane_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time cost of a pit stop per track."""
    return tires.pit_lane_loss(_LogTables(spark, data_dir).details(), _RaceTables(spark, data_dir).events())


def pit_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which order of tire compounds brings drivers home fastest, per track and race distance."""
    g, t = _LogTables(spark, data_dir), _RaceTables(spark, data_dir)
    return tires.pit_strategies(t.results(), t.events(), pits.stint_summary(g.details()), g.compounds())


# --- cross-checks and quality --------------------------------------------------------------

def race_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON lap times against log lap times, lap by lap."""
    return quality.race_reconcile(_RaceTables(spark, data_dir).lap_ticks(), _LogTables(spark, data_dir).details())


def combined_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap of either export with times, positions, contact, tires, fuel and damage."""
    t, g = _RaceTables(spark, data_dir), _LogTables(spark, data_dir)
    return race_laps.combined_laps(t.laps(), g.details(), t.roster(), t.events(), g.drivers(), g.compounds())


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who passed whom, on which lap and at which checkpoint."""
    t = _RaceTables(spark, data_dir)
    return race_laps.overtakes(results.checkpoint_times(t.docs), t.events())


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of lap time with tire age, per stint and per account."""
    g = _LogTables(spark, data_dir)
    return race_laps.stint_pace(g.details(), g.drivers(), g.compounds())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality figures per upload server."""
    d = tables.deliveries(spark, data_dir)
    return quality.quality_report(ledger.current_exports(d), race_json.validate_race_json(tables.race_json(spark, data_dir), d),
                                  _LogTables(spark, data_dir).rejects(), ledger.race_pairing(d))


# --- exports -------------------------------------------------------------------------------

def json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export current JSON files to six tables; returns rows written per race."""
    out_dir = out_dir or work_dir(spark, "json-export")
    return export.export_race_json(tables.race_json(spark, data_dir), tables.deliveries(spark, data_dir), out_dir)


def log_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export current log files to lap details, roster, compounds and rejects; rows per file."""
    out_dir = out_dir or work_dir(spark, "log-export")
    return export.export_race_log(tables.race_log(spark, data_dir), tables.deliveries(spark, data_dir), out_dir)


def driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace of human accounts from clean laps, comparable across tracks."""
    t, logs = _RaceTables(spark, data_dir), ledger.current_exports(tables.deliveries(spark, data_dir)).where("kind = 'log'")
    return pace.driver_pace(pace.clean_laps(t.laps(), t.roster(), t.events(), _events(spark, data_dir), logs))


def result_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV result sheet for each race to a new folder; returns their rows."""
    t, deliveries = _RaceTables(spark, data_dir), tables.deliveries(spark, data_dir)
    logs = ledger.current_exports(deliveries).where("kind = 'log'").select("race_id")
    rows = sheets.result_sheets(t.results(), t.roster(), t.laps(), pits.pit_stops(_events(spark, data_dir)), logs)
    version, out_dir = versioned.new_version(), out_dir or work_dir(spark, "result-sheets")
    versioned.write_version(rows, out_dir, "rows", version)
    rows = versioned.read_latest(spark, out_dir, "rows")
    sheets.write_sheets(rows, f"{out_dir}/sheets/v={version}")
    return rows


def lap_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Laps that corrected re-exports added, removed or altered."""
    return corrections.lap_corrections(tables.race_json(spark, data_dir), tables.race_log(spark, data_dir),
                                       tables.deliveries(spark, data_dir), out_dir or work_dir(spark, "lap-corrections"))


# --- streaming and incremental -------------------------------------------------------------

def race_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files in landing order; lap details of the current versions."""
    state = work_dir(spark, "race-log-stream")
    return pipelines.race_log_stream(spark, data_dir, state)


def live_standings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files; standings per race of the current versions."""
    state = work_dir(spark, "live-standings")
    return pipelines.live_standings_stream(spark, data_dir, state)


def server_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger; hourly delivery counts per upload server."""
    state = work_dir(spark, "server-activity")
    return pipelines.server_activity_stream(spark, data_dir, state)


def missing_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger; races whose second file had not landed a day after the first."""
    return pipelines.missing_file_alerts(spark, data_dir, work_dir(spark, "missing-files"))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental export run over everything that has landed."""
    state, out = work_dir(spark, "ingest-state"), work_dir(spark, "ingest-out")
    return pipelines.incremental_ingest(spark, data_dir, state, out)


# --- models --------------------------------------------------------------------------------

def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired-comparison strengths of human accounts."""
    t = _RaceTables(spark, data_dir)
    return models.driver_strength(t.roster(), t.results())


def driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving-style clusters of human accounts."""
    t, g = _RaceTables(spark, data_dir), _LogTables(spark, data_dir)
    features = models.driver_style_features(t.laps(), t.roster(), t.events(), pits.pit_stops(g.events()))
    return models.driver_clusters(features)


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-time predictions from track, lap, tires, fuel, compound and damage."""
    g = _LogTables(spark, data_dir)
    return models.lap_time_model(g.details(), _RaceTables(spark, data_dir).events(), g.compounds())


def finish_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing-position predictions from grid, track, vehicle and form."""
    t = _RaceTables(spark, data_dir)
    return models.finish_position_model(t.results(), t.roster(), t.events())


def public_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None, key_dir: str | None = None) -> DataFrame:
    """Copies of all current race files with pseudonyms in place of accounts and names."""
    return public_copies.publish_copies(
        tables.race_json(spark, data_dir), tables.race_log(spark, data_dir), tables.deliveries(spark, data_dir),
        out_dir or work_dir(spark, "public-exports"), key_dir or lasting_dir(spark, "keys"))
