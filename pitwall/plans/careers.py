"""Account-level analytics across all current races: careers, names, rivals, clans, form.

Humans are roster rows with a real account id (not "0") and ``ai`` not true. Results are
joined to roster rows on (race_id, driver_index), which reuses the race partitioning; the
per-account aggregations use map-side partial aggregation, so a very active account does not
land whole in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import is_human, iso_utc_timestamp, strip_whitespace, utc_date


def humans(roster: DataFrame) -> DataFrame:
    """Human roster rows."""
    return roster.filter(is_human(F.col("steam_id"), F.col("ai")))


def race_starts(events: DataFrame) -> DataFrame:
    """race_id -> start timestamp (utcStartTime read as ISO-8601 UTC, null if unreadable)."""
    return events.select("race_id", iso_utc_timestamp("utc_start_time").alias("start"))


def driver_career(roster: DataFrame, race_results: DataFrame, events: DataFrame,
                  fastest_laps: DataFrame) -> DataFrame:
    """Career totals per human account: races, wins, podiums, finishes, laps, fastest laps."""
    h = humans(roster).select("race_id", "driver_index", "steam_id")
    races = h.groupBy("steam_id").agg(F.count_distinct("race_id").alias("races"))
    entries = h.join(race_results, ["race_id", "driver_index"]).join(
        events.select("race_id", "max_laps"), "race_id", "left")
    order = F.col("entry_order")
    totals = entries.groupBy("steam_id").agg(
        F.count(F.when(order == 0, 1)).alias("wins"),
        F.count(F.when(order < 3, 1)).alias("podiums"),
        F.count(F.when(F.col("max_laps").isNotNull() & (F.col("laps_completed") >= F.col("max_laps")), 1)).alias("finishes"),
        F.sum("laps_completed").alias("laps"),
    )
    awards = h.join(fastest_laps.filter(F.col("position") == 1).select("race_id", "driver_index"),
                    ["race_id", "driver_index"]).groupBy("steam_id").agg(F.count("*").alias("fastest_lap_awards"))
    df = races.join(totals, "steam_id", "left").join(awards, "steam_id", "left")
    return df.select(
        "steam_id", F.col("races").cast("long").alias("races"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("wins", "podiums", "finishes", "laps", "fastest_lap_awards")],
    )


def driver_name_history(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Display names used by each account, first and last seen, and the current one."""
    h = humans(roster).join(race_starts(events), "race_id").filter(F.col("start").isNotNull())
    # The races of a very active account are gone before its names meet in one task.
    per_name = h.groupBy("steam_id", "name").agg(
        F.min("start").alias("first_seen"),
        F.max("start").alias("last_seen"),
        F.count_distinct("race_id").cast("long").alias("races"),
        F.max(F.struct("start", "race_id")).alias("latest"),
    )
    newest = F.max("latest").over(Window.partitionBy("steam_id"))
    return per_name.withColumn("is_current", F.col("latest") == newest).filter(F.col("name").isNotNull()).drop("latest")


def best_entries(roster: DataFrame, race_results: DataFrame) -> DataFrame:
    """One row per race and human account with a ranking entry: its best entry_order."""
    h = humans(roster).select("race_id", "driver_index", "steam_id")
    return (h.join(race_results.select("race_id", "driver_index", "entry_order"), ["race_id", "driver_index"])
            .groupBy("race_id", "steam_id").agg(F.min("entry_order").alias("entry_order")))


def head_to_head(roster: DataFrame, race_results: DataFrame) -> DataFrame:
    """Meetings and who finished ahead, per unordered pair of human accounts.

    Pairs are formed only within one race's classification (an equi-join on race_id), so
    their number is bounded by the square of one race's field, never of the whole data.
    """
    best = best_entries(roster, race_results)
    a = best.select("race_id", F.col("steam_id").alias("account_a"), F.col("entry_order").alias("oa"))
    b = best.select("race_id", F.col("steam_id").alias("account_b"), F.col("entry_order").alias("ob"))
    pairs = a.join(b, "race_id").filter(F.col("account_a") < F.col("account_b"))
    return pairs.groupBy("account_a", "account_b").agg(
        F.count("*").alias("meetings"),
        F.count(F.when(F.col("oa") < F.col("ob"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("ob") < F.col("oa"), 1)).alias("b_ahead"),
    )


def _winners(race_results: DataFrame) -> DataFrame:
    return race_results.filter(F.col("entry_order") == 0).select(
        "race_id", "driver_index", F.lit(True).alias("won")).dropDuplicates(["race_id", "driver_index"])


def clan_standings(roster: DataFrame, race_results: DataFrame) -> DataFrame:
    """Members, starts and wins per clan tag (trimmed, upper-cased; empty tags skipped)."""
    h = humans(roster).withColumn("clan_key", F.upper(strip_whitespace("clan")))
    h = h.filter(F.col("clan_key").isNotNull() & (F.col("clan_key") != ""))
    df = h.join(_winners(race_results), ["race_id", "driver_index"], "left")
    return df.groupBy(F.col("clan_key").alias("clan")).agg(
        F.count_distinct("steam_id").cast("long").alias("members"),
        F.count("*").alias("starts"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
    )


def country_stats(roster: DataFrame, race_results: DataFrame) -> DataFrame:
    """Distinct drivers, starts and wins per country flag (null and empty flags together)."""
    h = humans(roster).withColumn("flag_key", F.when(F.col("flag") != "", F.col("flag")))
    df = h.join(_winners(race_results), ["race_id", "driver_index"], "left")
    return df.groupBy(F.col("flag_key").alias("flag")).agg(
        F.count_distinct("steam_id").cast("long").alias("drivers"),
        F.count("*").alias("starts"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
    )


def finishes_in_order(roster: DataFrame, race_results: DataFrame, events: DataFrame) -> DataFrame:
    """Each human account's finishes numbered by start: steam_id, race_id, race_seq, finish_position.

    Races are numbered within a day and the earlier days' counts added, so that one task never
    holds all races of a very active account.
    """
    best = best_entries(roster, race_results).join(race_starts(events), "race_id").filter(F.col("start").isNotNull())
    best = best.withColumn("day", utc_date("start"))
    days = Window.partitionBy("steam_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = best.groupBy("steam_id", "day").agg(F.count("*").alias("n")).select(
        "steam_id", "day", F.coalesce(F.sum("n").over(days), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("steam_id", "day").orderBy("start", "race_id"))
    return best.withColumn("in_day", in_day).join(before, ["steam_id", "day"]).select(
        "steam_id", "race_id", (F.col("before") + F.col("in_day")).alias("race_seq"),
        (F.col("entry_order") + 1).cast("long").alias("finish_position"))


def mean_of_recent(finishes: DataFrame, first: int, last: int, name: str, block: int = 1000) -> DataFrame:
    """Add the mean finish over the account's races from ``first`` to ``last`` places away (0: this one).

    Accounts are cut into blocks of races, and each block also gets the races that its first
    rows look back on.
    """
    own = F.floor(F.col("race_seq") / block)
    reached = F.floor((F.col("race_seq") - first) / block)
    rows = finishes.withColumn("own", own).withColumn("block", F.explode(F.sequence(own, reached)))
    around = Window.partitionBy("steam_id", "block").orderBy("race_seq").rowsBetween(first, last)
    return rows.withColumn(name, F.avg("finish_position").over(around)).filter("block = own").drop("own", "block")


def driver_form_rolling(roster: DataFrame, race_results: DataFrame, events: DataFrame) -> DataFrame:
    """Rolling mean finishing position over each human account's last five races."""
    return mean_of_recent(finishes_in_order(roster, race_results, events), -4, 0, "rolling_avg")


def driver_retention(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Of the human accounts that first raced in a month, how many race in each later month."""
    months = humans(roster).join(race_starts(events), "race_id").filter(F.col("start").isNotNull()).select(
        "steam_id", F.trunc(utc_date("start"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("steam_id"))
    later = F.months_between("month", "cohort_month").cast("long")
    active = months.withColumn("cohort_month", cohort).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("active"))
    # Every account is active in its first month.
    accounts = active.filter("months_later = 0").select("cohort_month", F.col("active").alias("accounts"))
    return active.join(accounts, "cohort_month").select(
        "cohort_month", "months_later", "accounts", "active", (F.col("active") / F.col("accounts")).alias("share"))


# Sessions whose races lie exactly this far apart are merged, so it is just under three hours.
SESSION_GAP = "2 hours 59 minutes 59 seconds 999999 microseconds"


def playing_sessions(roster: DataFrame, race_results: DataFrame, events: DataFrame) -> DataFrame:
    """Each human account's races in playing sessions: races that start less than three hours apart.

    Laps and race time are those of the account's best entry in each race.
    """
    listed = humans(roster).select("race_id", "driver_index", "steam_id")
    best = listed.join(race_results, ["race_id", "driver_index"], "left").groupBy("race_id", "steam_id").agg(
        F.min_by(F.struct("laps_completed", "finish_time"), "entry_order").alias("entry"))
    races = best.join(events.select("race_id", "track_guid", iso_utc_timestamp("utc_start_time").alias("start")), "race_id").where(
        "start is not null")
    sessions = races.groupBy("steam_id", F.session_window("start", SESSION_GAP).alias("session")).agg(
        F.min("start").alias("session_start"), F.max("start").alias("last_start"), F.count("*").alias("races"),
        F.count_distinct("track_guid").alias("tracks"), F.coalesce(F.sum("entry.laps_completed"), F.lit(0)).alias("laps"),
        F.coalesce(F.sum("entry.finish_time"), F.lit(0.0)).alias("race_time"))
    return sessions.drop("session")
