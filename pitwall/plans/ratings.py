"""Skill ratings of human accounts, by race or with each day rated from the ratings at its start.

A race needs the ratings that the races before it left, so races are replayed in order. They are cut
into periods with a bounded number of entries. One task replays a period, which takes it about a second;
the ratings it ends with are stored as a table, and the next period, or the next run, goes on from there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import utc_date
from pitwall.plans.careers import humans, race_starts
from pitwall.session import materialize
from pitwall.sources.versioned import batch_number, committed_batches, read_batches, write_batch

FIRST_RATING = 1500.0
MOST_GAIN = 32.0  # of one race, against opponents who were sure to win
SPREAD = 400.0    # rating points that make a win ten times as likely as a loss
ENTRIES_AT_ONCE = 100_000
HISTORY = "rating_history"
HISTORY_SCHEMA = "steam_id string, day date, races long, rating_before double, rating double"


def ranked_humans(roster: DataFrame, race_results: DataFrame, events: DataFrame) -> DataFrame:
    """race_id, start, day, steam_id and best entry_order of every human in races with two or more of them."""
    entries = humans(roster).join(race_results, ["race_id", "driver_index"]).groupBy("race_id", "steam_id").agg(
        F.min("entry_order").alias("entry_order"))
    days = race_starts(events).where("start is not null").withColumn("day", utc_date("start"))
    return entries.join(days, "race_id").withColumn("n", F.count("*").over(Window.partitionBy("race_id"))).where("n > 1")


def periods(entries: DataFrame, most_days: int = 366) -> list[list[int]]:
    """First and last day, in days since 1970, of periods that follow each other and cover all ``entries``.

    A period has at most ``ENTRIES_AT_ONCE`` entries, or is a single day.
    """
    found, size = [], 0
    for day, count in entries.groupBy(F.unix_date("day").alias("day")).count().orderBy("day").collect():
        if found and size + count <= ENTRIES_AT_ONCE and day < found[-1][0] + most_days:
            found[-1][1], size = day, size + count
        else:
            found.append([day, day])
            size = count
    return found


def rate_period(entries: DataFrame, start: DataFrame, whole_days: bool) -> DataFrame:
    """steam_id, day, step, races, rating_before and rating of every step that an account raced in.

    Ratings only change between steps. A step is a day if ``whole_days``, else a race; races go by
    start, then race_id. ``start`` has each earlier account's steam_id and rating.
    """
    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["start", "race_id"], ignore_index=True)
        account, names = pd.factorize(rows["steam_id"])
        rating = np.empty(len(names))
        rating[account] = rows["rating"].fillna(FIRST_RATING)
        order, race, day = (rows[c].to_numpy() for c in ("entry_order", "race_id", "day"))
        ends = np.append(np.flatnonzero(race[1:] != race[:-1]) + 1, len(rows))
        steps, change, first, begin = [], np.empty(len(rows)), 0, 0
        for end in ends:
            before, place = rating[account[begin:end]], order[begin:end]
            expected = 1 / (1 + 10 ** ((before - before[:, None]) / SPREAD))
            gain = np.where(place[:, None] == place, 0.0, (place[:, None] < place) - expected)
            change[begin:end] = gain.sum(axis=1) * MOST_GAIN / (end - begin - 1)
            begin = end
            if whole_days and end < len(rows) and day[end] == day[first]:
                continue
            who, row, races = np.unique(account[first:end], return_inverse=True, return_counts=True)
            last = rating[who]
            rating[who] = last + np.bincount(row, change[first:end]) / races
            steps.append((who, np.full(len(who), day[first]), np.full(len(who), len(steps)), races, last, rating[who]))
            first = end
        who, *rest = (np.concatenate(c) for c in zip(*steps, strict=True))
        return pd.DataFrame(dict(zip(("steam_id", "day", "step", "races", "rating_before", "rating"), (names[who], *rest), strict=True)))

    rows = entries.join(start.select("steam_id", "rating"), "steam_id", "left").select(
        "steam_id", "race_id", F.unix_micros("start").alias("start"), F.unix_date("day").alias("day"), "entry_order", "rating")
    rated = rows.groupBy().applyInPandas(
        replay, "steam_id string, day int, step long, races long, rating_before double, rating double")
    return rated.withColumn("day", F.date_from_unix_date("day"))


def driver_rating_history(roster: DataFrame, race_results: DataFrame, events: DataFrame, state_dir: str,
                          days_at_once: int = 366) -> DataFrame:
    """One row per human account and day with a rated race: races, rating_before and rating.

    Everybody starts at 1500. A race among n humans moves an account by 32 / (n - 1) times its wins
    less those expected from the ratings at the start of the day, and a day by the mean of its races.
    Periods that ``state_dir`` already holds are kept, so a stopped run goes on with the next
    one, and a later run rates only new days. Races that land after their day was rated
    count from a new ``state_dir`` on.
    """
    spark = roster.sparkSession
    entries = materialize(ranked_humans(roster, race_results, events))
    number = F.unix_date("day")  # days since 1970
    done = committed_batches(spark, state_dir, HISTORY)
    new = entries.where(number > batch_number(done[-1])) if done else entries
    for first, last in periods(new, days_at_once):
        history = read_batches(spark, state_dir, HISTORY, HISTORY_SCHEMA)
        start = history.groupBy("steam_id").agg(F.max_by("rating", "day").alias("rating"))
        rated = rate_period(new.where(number.between(first, last)), start, whole_days=True)
        write_batch(rated.drop("step"), state_dir, HISTORY, last)
    return read_batches(spark, state_dir, HISTORY, HISTORY_SCHEMA)


def driver_ratings(roster: DataFrame, race_results: DataFrame, events: DataFrame) -> DataFrame:
    """Rating of every human account after its last race, rated race by race in order of their starts.

    Also rated_races and peak, the highest rating the account had, its first one included.
    """
    entries = materialize(ranked_humans(roster, race_results, events))
    standing = roster.sparkSession.createDataFrame([], "steam_id string, period int, rating double, rated_races long, peak double")
    for period, (first, last) in enumerate(periods(entries)):
        rated = rate_period(entries.where(F.unix_date("day").between(first, last)), standing, whole_days=False)
        rated = rated.groupBy("steam_id").agg(
            F.lit(period).alias("period"), F.max_by("rating", "step").alias("rating"), F.sum("races").alias("rated_races"),
            F.greatest(F.max("rating"), F.lit(FIRST_RATING)).alias("peak"))
        standing = materialize(standing.unionByName(rated).groupBy("steam_id").agg(
            F.max("period").alias("period"), F.max_by("rating", "period").alias("rating"),
            F.sum("rated_races").alias("rated_races"), F.max("peak").alias("peak")))
    return standing.drop("period")
