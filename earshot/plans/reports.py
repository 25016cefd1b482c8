"""Listening reports over the stored facts and the track dimension.

Each report has a DataFrame function, taking the stored listen rows (and the
track dimension where needed), and a job of (spark, tables_dir) that reads the
stored tables. Reports count each listen id once (see ``listens``). Times are
UTC wall-clock; dates are UTC calendar dates unless a zone is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import instant_epoch_seconds, instant_utc_date, utc_wall_in_zone
from ..operators.components import connected_components
from ..operators.cooccurrence import top_cooccurring
from ..operators.grouping import first_per_group, top_k, top_n_per_group, trailing_range_max
from ..sources import tables
from .listens import dedupe_listens, listens_of_day, timed

DEFAULT_DAY = "2026-03-02"


def _percentage(part, total):
    """100 * part / total in doubles, rounded to 2 places, halves away from zero."""
    return F.round(F.lit(100.0) * part.cast("double") / total.cast("double"), 2)


# ---------------------------------------------------------------- counts per user

def listens_per_user_of(log: DataFrame) -> DataFrame:
    listens = dedupe_listens(log.select("listen_id", "user_name", "ingested_at", "source_file", "listened_at_ts"))
    return listens.groupBy("user_name").agg(F.count(F.lit(1)).alias("songs_listened"))


def top_users_of(log: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most listens, ties by name (binary order)."""
    return top_k(listens_per_user_of(log), [F.desc("songs_listened"), F.asc("user_name")], k)


def total_listeners_of(log: DataFrame) -> DataFrame:
    """Distinct users with a timed listen: the denominator of activity shares."""
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file")))
    return listens.agg(F.count_distinct("user_name").alias("total_users"))


def active_users_on_day_of(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct users with a listen on one UTC day; always one row."""
    listens = listens_of_day(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file"), day)
    return listens.agg(F.count_distinct("user_name").alias("active_users"))


def listens_on_day_of(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return listens_of_day(log, day)


# ---------------------------------------------------------------- per user and day

def user_daily_listen_counts_of(log: DataFrame) -> DataFrame:
    listens = dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file"))
    return listens.groupBy("user_name", "listen_date").agg(F.count(F.lit(1)).alias("listens"))


def user_active_days_of(log: DataFrame) -> DataFrame:
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file")))
    return (listens.select("listen_date", "user_name").distinct()
            .withColumn("listened", F.lit(1).cast("int")))


def top_days_per_user_of(log: DataFrame, n: int = 3) -> DataFrame:
    """Each user's n busiest dates; earlier date first on ties, NULL date last."""
    counts = user_daily_listen_counts_of(log)
    top = top_n_per_group(counts, ["user_name"], [F.desc("listens"), F.asc_nulls_last("listen_date")], n)
    return (top.select(F.col("user_name").alias("user"), F.col("listens").alias("number_of_listens"),
                       F.col("listen_date").alias("date"))
            .orderBy(F.asc("user"), F.desc("number_of_listens"), F.asc_nulls_last("date")))


def user_trailing_max_daily_listens_of(log: DataFrame, days: int = 7) -> DataFrame:
    counts = user_daily_listen_counts_of(log).where(F.col("listen_date").isNotNull())
    return trailing_range_max(counts, ["user_name"], "listen_date", "listens", days)


# ---------------------------------------------------------------- daily activity

def _user_days(log: DataFrame, tz: str = "UTC") -> DataFrame:
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file")))
    local_day = F.to_date(utc_wall_in_zone("listened_at_ts", tz))
    return listens.select(local_day.alias("date"), "user_name").distinct()


def _daily_from_user_days(user_days: DataFrame) -> DataFrame:
    total = user_days.agg(F.count_distinct("user_name")).scalar()
    daily = user_days.groupBy("date").agg(F.count(F.lit(1)).alias("number_active_users"))
    return (daily.select("date", "number_active_users",
                         _percentage(F.col("number_active_users"), total).alias("percentage_active_users"))
            .orderBy("date"))


def daily_active_users_of(log: DataFrame) -> DataFrame:
    """Users active per UTC day and their share of all users with a timed listen."""
    return _daily_from_user_days(_user_days(log))


def daily_active_users_in_zone_of(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """As daily_active_users, with day boundaries in zone tz (DST applied)."""
    return _daily_from_user_days(_user_days(log, tz))


def rolling_active_users_from_user_days(user_days: DataFrame, days: int = 7) -> DataFrame:
    """Per calendar day, users active on it or the days - 1 days before it.

    A user active on d is counted on d .. d + days - 1. Per user, consecutive
    active days give disjoint intervals (cut at the next active day), so the
    count per day is a running sum of +1/-1 interval bounds over the calendar.
    The work grows with user-days, not with user-days times the window.
    """
    total = user_days.agg(F.count_distinct("user_name")).scalar()
    last_day = user_days.agg(F.max("date")).scalar()
    w = Window.partitionBy("user_name").orderBy("date")
    spans = user_days.select(
        "date",
        F.least(F.date_add("date", days - 1), F.date_sub(F.lead("date").over(w), 1)).alias("_reach"),
    ).select(F.col("date").alias("start"), F.least(F.coalesce("_reach", F.date_add("date", days - 1)), last_day).alias("end"))
    bounds = spans.select(F.col("start").alias("date"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.date_add("end", 1).alias("date"), F.lit(-1).alias("delta")))
    deltas = bounds.groupBy("date").agg(F.sum("delta").alias("delta"))
    calendar = user_days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    # One row per calendar day: a small, bounded table, so one ordered window suffices.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counted = (calendar.join(deltas, "date", "left")
               .select("date", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("number_active_users")))
    return (counted.select("date", "number_active_users",
                           _percentage(F.col("number_active_users"), total).alias("percentage_active_users"))
            .orderBy("date"))


def rolling_active_users_of(log: DataFrame, days: int = 7) -> DataFrame:
    return rolling_active_users_from_user_days(_user_days(log), days)


def new_users_from_user_days(user_days: DataFrame) -> DataFrame:
    """New users per calendar day (first active date) and the running total, from (date, user_name)."""
    firsts = user_days.groupBy("user_name").agg(F.min("date").alias("date"))
    per_day = firsts.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))
    calendar = firsts.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    # One row per calendar day: a small, bounded table, so one ordered window suffices.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(per_day, "date", "left")
            .select("date", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))
            .withColumn("total_users", F.sum("new_users").over(running).cast("bigint"))
            .orderBy("date"))


def new_users_per_day_of(log: DataFrame) -> DataFrame:
    """Users whose first UTC listen date is each day, and the running total."""
    return new_users_from_user_days(_user_days(log))


def hourly_listening_profile_of(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Listens, listeners and share per weekday (1 = Monday) and hour, all 168 slots."""
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file")))
    local = utc_wall_in_zone("listened_at_ts", tz)
    slots = listens.select((F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"), "user_name")
    per_user = slots.groupBy("weekday", "hour", "user_name").agg(F.count(F.lit(1)).alias("n"))
    per_slot = per_user.groupBy("weekday", "hour").agg(
        F.sum("n").alias("listens"), F.count(F.lit(1)).alias("listeners"))
    all_timed = per_slot.agg(F.sum("listens")).scalar()
    spark = log.sparkSession
    # The 168 (weekday, hour) slots, numbered 0 to 167.
    grid = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    joined = grid.join(per_slot, ["weekday", "hour"], "left")
    listens_col = F.coalesce("listens", F.lit(0)).cast("bigint")
    return (joined.select(
        "weekday", "hour", listens_col.alias("listens"),
        F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
        F.when(F.coalesce(all_timed, F.lit(0)) > 0, F.lit(100.0) * listens_col / all_timed)
        .otherwise(F.lit(0.0)).alias("share"))
        .orderBy("weekday", "hour"))


def user_listening_streaks_of(log: DataFrame) -> DataFrame:
    """Per user: active days, longest run of consecutive days, and the current run.

    Runs are found with the gaps-and-islands rule: date minus its rank within
    the user's dates is constant along a run.
    """
    user_days = _user_days(log)
    last_day = user_days.agg(F.max("date")).scalar()
    w = Window.partitionBy("user_name").orderBy("date")
    islands = user_days.withColumn("_island", F.date_sub("date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_name", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start"), F.max("date").alias("end"))
    return (runs.groupBy("user_name").agg(
        F.sum("length").alias("active_days"),
        F.max(F.struct(F.col("length"), F.date_diff(F.lit(dt.date(9999, 12, 31)), "start").alias("_later"),
                       F.col("start"))).alias("_best"),
        F.max(F.when(F.col("end") == last_day, F.col("length")).otherwise(F.lit(0))).alias("current_streak"))
        .select("user_name", F.col("active_days").cast("bigint"),
                F.col("_best.length").cast("bigint").alias("longest_streak"),
                F.col("_best.start").alias("longest_streak_start"),
                F.col("current_streak").cast("bigint"))
        .orderBy("user_name"))


def weekly_retention_cohorts_of(log: DataFrame) -> DataFrame:
    """Cohorts by the Monday of each user's first listen week, and weekly return."""
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file")))
    user_weeks = listens.select("user_name", F.to_date(F.date_trunc("week", "listened_at_ts")).alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    last_week = user_weeks.agg(F.max("week")).scalar()
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_name")
              .select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(
        F.sequence(F.lit(0), (F.date_diff(last_week, "cohort_week") / 7).cast("int"))).alias("week_offset"))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int"), F.col("cohort_size").cast("bigint"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))
            .withColumn("retention", F.col("active_users").cast("double") / F.col("cohort_size"))
            .orderBy("cohort_week", "week_offset"))


def late_listen_report_of(log: DataFrame) -> DataFrame:
    """Per UTC load date and whole days of lag: listens and distinct users."""
    listens = dedupe_listens(log.select("listen_id", "user_name", "listened_at", "listened_at_ts",
                                        "ingested_at", "source_file"))
    lag = instant_epoch_seconds("ingested_at") - F.col("listened_at")
    keyed = listens.select(instant_utc_date("ingested_at").alias("load_date"),
                           F.floor(lag / F.lit(86400)).cast("bigint").alias("lag_days"), "user_name")
    per_user = keyed.groupBy("load_date", "lag_days", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("load_date", "lag_days")
            .agg(F.sum("n").cast("bigint").alias("listens"), F.count(F.lit(1)).alias("users"))
            .orderBy("load_date", "lag_days"))


def source_listen_counts_of(log: DataFrame) -> DataFrame:
    """What the facts hold per source file, all rows as stored."""
    return (log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("listen_id").alias("listens"),
        F.count_distinct("user_name").alias("users"),
        F.min("listened_at_ts").alias("first_listened_at"),
        F.max("listened_at_ts").alias("last_listened_at"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
        .orderBy("source_file"))


def quarantine_error_summary_of(quarantine: DataFrame) -> DataFrame:
    return (quarantine.groupBy("source_file", "error_message").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("raw_json") == "", F.lit(1))).alias("empty_lines"),
        F.min("line_number").alias("first_line"), F.max("line_number").alias("last_line"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
        .orderBy(F.asc("source_file"), F.desc("lines"), F.asc("error_message")))


# ---------------------------------------------------------------- tracks

def listens_with_tracks_of(log: DataFrame, track: DataFrame) -> DataFrame:
    listens = dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "track_key",
                                        "ingested_at", "source_file"))
    return (listens.where(F.col("track_key").isNotNull()).join(track, "track_key", "inner")
            .select("listen_id", "user_name", "listened_at_ts", "track_key", "recording_msid", "artist_msid",
                    "release_msid", "artist_name", "track_name", "release_name"))


def _plays_per_user_track(log: DataFrame) -> DataFrame:
    listens = dedupe_listens(log.select("listen_id", "user_name", "track_key", "listened_at_ts",
                                        "ingested_at", "source_file"))
    return (listens.where(F.col("track_key").isNotNull())
            .groupBy("user_name", "track_key").agg(
                F.count(F.lit(1)).alias("plays"),
                F.min("listened_at_ts").alias("first_played_at"),
                F.max("listened_at_ts").alias("last_played_at")))


def user_track_play_counts_of(log: DataFrame) -> DataFrame:
    return _plays_per_user_track(log)


def top_tracks_of(log: DataFrame, track: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks with most listens (known tracks only), ties by track_key."""
    plays = _plays_per_user_track(log)
    per_track = (plays.join(track.select("track_key"), "track_key", "left_semi")
                 .groupBy("track_key").agg(F.sum("plays").cast("bigint").alias("listens"),
                                           F.count(F.lit(1)).alias("listeners")))
    best = top_k(per_track, [F.desc("listens"), F.asc("track_key")], k)
    return (best.join(track.select("track_key", "artist_name", "track_name", "release_name"), "track_key")
            .select("track_key", "artist_name", "track_name", "release_name", "listens", "listeners")
            .orderBy(F.desc("listens"), F.asc("track_key")))


def top_artists_of(log: DataFrame, track: DataFrame, k: int = 10) -> DataFrame:
    """The k artist names with most listens, and their distinct listeners."""
    plays = _plays_per_user_track(log)
    per_artist_user = (plays.join(track.select("track_key", "artist_name"), "track_key")
                       .where(F.col("artist_name").isNotNull())
                       .groupBy("artist_name", "user_name").agg(F.sum("plays").alias("plays")))
    per_artist = per_artist_user.groupBy("artist_name").agg(
        F.sum("plays").cast("bigint").alias("listens"), F.count(F.lit(1)).alias("listeners"))
    return top_k(per_artist, [F.desc("listens"), F.asc("artist_name")], k)


def first_listen_per_user_of(log: DataFrame, track: DataFrame) -> DataFrame:
    """Each user's earliest timed listen of a known track, lowest listen_id on ties."""
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "track_key",
                                              "ingested_at", "source_file")))
    known = listens.join(track.select("track_key"), "track_key", "left_semi")
    firsts = known.groupBy("user_name").agg(
        F.min(F.struct("listened_at_ts", "listen_id", "track_key")).alias("_first"))
    return (firsts.select("user_name", F.col("_first.listened_at_ts").alias("first_listened_at"),
                          F.col("_first.track_key").alias("track_key"))
            .join(track.select("track_key", "artist_name", "track_name", "release_name"), "track_key")
            .select("user_name", "first_listened_at", "artist_name", "track_name", "release_name")
            .orderBy("user_name"))


def track_first_heard_of(log: DataFrame, track: DataFrame) -> DataFrame:
    """When each known track was first heard, by whom, and its listens and listeners."""
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "track_key",
                                              "ingested_at", "source_file")))
    known = listens.join(track.select("track_key"), "track_key", "left_semi")
    per_user = known.groupBy("track_key", "user_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("listened_at_ts", "listen_id")).alias("_first"))
    per_track = per_user.groupBy("track_key").agg(
        F.sum("n").cast("bigint").alias("listens"), F.count(F.lit(1)).alias("listeners"),
        F.min(F.struct(F.col("_first.listened_at_ts").alias("ts"), F.col("_first.listen_id").alias("id"),
                       F.col("user_name"))).alias("_first"))
    return (per_track.join(track.select("track_key", "artist_name", "track_name"), "track_key")
            .select("track_key", "artist_name", "track_name", F.col("_first.ts").alias("first_heard_at"),
                    F.col("_first.user_name").alias("first_listener"), "listens", "listeners")
            .orderBy("first_heard_at", "track_key"))


def unplayed_tracks_of(log: DataFrame, track: DataFrame) -> DataFrame:
    # Distinct keys first: the popular tracks' listens never meet in one task.
    played = log.select("track_key").where(F.col("track_key").isNotNull()).distinct()
    return track.join(played, "track_key", "left_anti")


def co_listened_track_pairs_of(log: DataFrame, k: int = 20, min_shared: int = 2,
                               max_tracks_per_user: int | None = None) -> DataFrame:
    """Per track, the k other tracks with most shared listeners (at least min_shared).

    Users with up to max_tracks_per_user distinct tracks (by default chosen
    so that few exceed it) have their track pairs counted one by one. Heavier
    users count like any other, at less cost (see ``top_cooccurring``).
    """
    listens = dedupe_listens(log.select("listen_id", "user_name", "track_key", "listened_at_ts",
                                        "ingested_at", "source_file"))
    user_tracks = listens.where(F.col("track_key").isNotNull()).select("user_name", "track_key")
    best = top_cooccurring(user_tracks, "user_name", "track_key", k, min_shared, max_tracks_per_user)
    return best.select(F.col("item").alias("track_key"), F.col("other").alias("other_key"),
                       F.col("shared").cast("bigint").alias("shared_listeners"),
                       F.col("item_holders").cast("bigint").alias("track_listeners"),
                       F.col("other_holders").cast("bigint").alias("other_listeners"),
                       F.col("rank").cast("int"))


# ---------------------------------------------------------------- jobs over a tables folder

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listen_log(spark, tables_dir)


def _track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.track_dim(spark, tables_dir)


def listens_per_user(spark, tables_dir):
    return listens_per_user_of(_log(spark, tables_dir))


def top_users(spark, tables_dir, k: int = 10):
    return top_users_of(_log(spark, tables_dir), k)


def total_listeners(spark, tables_dir):
    return total_listeners_of(_log(spark, tables_dir))


def active_users_on_day(spark, tables_dir, day=DEFAULT_DAY):
    return active_users_on_day_of(_log(spark, tables_dir), day)


def listens_on_day(spark, tables_dir, day=DEFAULT_DAY):
    return listens_on_day_of(_log(spark, tables_dir), day)


def user_daily_listen_counts(spark, tables_dir):
    return user_daily_listen_counts_of(_log(spark, tables_dir))


def user_active_days(spark, tables_dir):
    return user_active_days_of(_log(spark, tables_dir))


def top_days_per_user(spark, tables_dir, n: int = 3):
    return top_days_per_user_of(_log(spark, tables_dir), n)


def user_trailing_max_daily_listens(spark, tables_dir, days: int = 7):
    return user_trailing_max_daily_listens_of(_log(spark, tables_dir), days)


def daily_active_users(spark, tables_dir):
    return daily_active_users_of(_log(spark, tables_dir))


def daily_active_users_in_zone(spark, tables_dir, tz: str = "UTC"):
    return daily_active_users_in_zone_of(_log(spark, tables_dir), tz)


def rolling_active_users(spark, tables_dir, days: int = 7):
    return rolling_active_users_of(_log(spark, tables_dir), days)


def new_users_per_day(spark, tables_dir):
    return new_users_per_day_of(_log(spark, tables_dir))


def hourly_listening_profile(spark, tables_dir, tz: str = "UTC"):
    return hourly_listening_profile_of(_log(spark, tables_dir), tz)


def user_listening_streaks(spark, tables_dir):
    return user_listening_streaks_of(_log(spark, tables_dir))


def weekly_retention_cohorts(spark, tables_dir):
    return weekly_retention_cohorts_of(_log(spark, tables_dir))


def late_listen_report(spark, tables_dir):
    return late_listen_report_of(_log(spark, tables_dir))


def source_listen_counts(spark, tables_dir):
    return source_listen_counts_of(_log(spark, tables_dir))


def quarantine_error_summary(spark, tables_dir):
    return quarantine_error_summary_of(tables.quarantine_log(spark, tables_dir))


def listens_with_tracks(spark, tables_dir):
    return listens_with_tracks_of(_log(spark, tables_dir), _track(spark, tables_dir))


def user_track_play_counts(spark, tables_dir):
    return user_track_play_counts_of(_log(spark, tables_dir))


def top_tracks(spark, tables_dir, k: int = 10):
    return top_tracks_of(_log(spark, tables_dir), _track(spark, tables_dir), k)


def top_artists(spark, tables_dir, k: int = 10):
    return top_artists_of(_log(spark, tables_dir), _track(spark, tables_dir), k)


def first_listen_per_user(spark, tables_dir):
    return first_listen_per_user_of(_log(spark, tables_dir), _track(spark, tables_dir))


def track_first_heard(spark, tables_dir):
    return track_first_heard_of(_log(spark, tables_dir), _track(spark, tables_dir))


def unplayed_tracks(spark, tables_dir):
    return unplayed_tracks_of(_log(spark, tables_dir), _track(spark, tables_dir))


def co_listened_track_pairs(spark, tables_dir, k: int = 20, min_shared: int = 2,
                            max_tracks_per_user: int | None = None):
    return co_listened_track_pairs_of(_log(spark, tables_dir), k, min_shared, max_tracks_per_user)


def recording_identity_groups_of(track: DataFrame) -> DataFrame:
    """Group track keys linked by a shared recording id or a shared artist and title.

    Empty and NULL values link nothing; values are compared byte for byte.
    """
    def filled(c: str):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    by_recording = track.where(filled("recording_msid")).select(
        "track_key", F.struct(F.lit("recording").alias("kind"), F.col("recording_msid").alias("a"),
                              F.lit(None).cast("string").alias("b")).alias("key"))
    by_title = track.where(filled("artist_name") & filled("track_name")).select(
        "track_key", F.struct(F.lit("title").alias("kind"), F.col("artist_name").alias("a"),
                              F.col("track_name").alias("b")).alias("key"))
    members = track.select("track_key").distinct()
    groups = connected_components(members, by_recording.unionByName(by_title), member="track_key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (track.select("track_key").join(groups, "track_key").join(sizes, "component")
            .select("track_key", F.col("component").alias("group_key"), F.col("group_size").cast("bigint")))


def recording_identity_groups(spark, tables_dir):
    return recording_identity_groups_of(_track(spark, tables_dir))
