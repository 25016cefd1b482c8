"""Weekly track charts and each user's year in review.

Both count a listen once for a user, second and track, whichever file or load
brought it, and only listens of tracks that the track dimension knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.grouping import top_n_per_group
from ..sources import tables

DAY_SECONDS = 86_400
MASK_BITS = 63
MASKS = 366 // MASK_BITS + 1


def _distinct_listens(log: DataFrame) -> DataFrame:
    """One row for each user, second and track, with its UTC day as a number since 1970-01-01."""
    listens = log.where("track_key is not null").select("user_name", "listened_at", "track_key").distinct()
    return listens.withColumn("day", F.floor(F.col("listened_at") / DAY_SECONDS).cast("int"))


def weekly_track_chart_of(log: DataFrame, tracks: DataFrame, k: int = 40) -> DataFrame:
    """The k most played tracks of every week (Monday to Sunday, UTC), with their way through the charts.

    Ties go to the smaller track key. ``previous_rank`` is the rank in the week
    just before, ``peak_rank`` the best so far, ``weeks_on_chart`` the number of
    charts so far that hold the track, gaps allowed.

    A week's plays of a hit are counted per listener first, so they are spread
    over tasks by user. The history windows see chart rows only.
    """
    monday = F.date_from_unix_date((F.floor((F.col("day") + 3) / 7) * 7 - 3).cast("int"))
    per_listener = (_distinct_listens(log).withColumn("week_start", monday)
                    .groupBy("week_start", "track_key", "user_name").agg(F.count(F.lit(1)).alias("n")))
    plays = (per_listener.groupBy("week_start", "track_key")
             .agg(F.sum("n").alias("listens"), F.count(F.lit(1)).alias("listeners"))
             .join(tracks.select("track_key"), "track_key", "left_semi"))
    chart = top_n_per_group(plays, ["week_start"], [F.desc("listens"), F.asc("track_key")], k, rank_col="rank")
    weeks = Window.partitionBy("track_key").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, 0)
    last_week = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    history = chart.withColumns({
        "previous_rank": F.when(last_week, F.lag("rank").over(weeks)),
        "peak_rank": F.min("rank").over(so_far), "weeks_on_chart": F.count(F.lit(1)).over(so_far)})
    return (history.join(tracks.select("track_key", "artist_name", "track_name"), "track_key")
            .select("week_start", "rank", "track_key", "artist_name", "track_name", "listens", "listeners",
                    "previous_rank", "peak_rank", "weeks_on_chart")
            .orderBy("week_start", "rank"))


def _day_masks(day_of_year: Column) -> list[Column]:
    """A year's days as bits of a few numbers, so that sets of days merge in partial aggregates."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day_of_year, F.lit(MASK_BITS)))
    return [F.bit_or(F.when(F.floor(day_of_year / MASK_BITS) == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"days_{i}")
            for i in range(MASKS)]


def user_year_in_review_of(log: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user and UTC year: listens, active days, tracks and artists heard, and the favourite track and artist.

    Ties go to the smaller track key or name. A track without an artist name
    counts for no artist. Names are compared as written; the empty one is a name.
    """
    date = F.date_from_unix_date("day")
    masks = [f"days_{i}" for i in range(MASKS)]
    per_track = (_distinct_listens(log).select("user_name", "track_key", F.year(date).alias("year"), F.dayofyear(date).alias("d"))
                 .groupBy("user_name", "year", "track_key").agg(F.count(F.lit(1)).alias("n"), *_day_masks(F.col("d")))
                 .join(tracks.select("track_key", "artist_name"), "track_key"))

    def favourite(count: str, name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col(count)).alias("n"), F.col(name).alias("name"))))

    per_artist = per_track.groupBy("user_name", "year", "artist_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("tracks"), favourite("n", "track_key").alias("track"),
        *[F.bit_or(m).alias(m) for m in masks])
    per_year = per_artist.groupBy("user_name", "year").agg(
        F.sum("n").alias("listens"), F.sum("tracks").alias("tracks"), F.count("artist_name").alias("artists"),
        F.min("track").alias("track"), favourite("n", "artist_name").alias("artist"), *[F.bit_or(m).alias(m) for m in masks])
    active_days = sum((F.bit_count(m) for m in masks), F.lit(0)).cast("bigint")
    return per_year.select(
        "user_name", "year", "listens", active_days.alias("active_days"), "tracks", "artists",
        F.col("track.name").alias("top_track_key"), (-F.col("track.n")).alias("top_track_listens"),
        F.col("artist.name").alias("top_artist"), (-F.col("artist.n")).alias("top_artist_listens"))


# ---------------------------------------------------------------- jobs over a tables folder

def weekly_track_chart(spark, tables_dir, k: int = 40):
    return weekly_track_chart_of(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir), k)


def user_year_in_review(spark, tables_dir):
    return user_year_in_review_of(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir))
