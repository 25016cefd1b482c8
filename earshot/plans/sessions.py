"""Listening sessions: a user's listens split wherever the gap to the previous listen exceeds a limit.

A per-user window over all listens would put the heaviest user (a radio
account with a tenth of all rows) into one task. So the order is followed
within (user, hour) slices, and only one row per slice crosses slice borders:
each slice learns the last listen and the last session start of the slices
before it through a per-user window over slices, which stays small (one row
per active hour of a user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import tables
from .listens import dedupe_listens, timed

DEFAULT_GAP_MINUTES = 30


def user_listening_sessions_of(log: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per user: sessions, listens, longest session (seconds and listens) and mean listens per session.

    A session starts at a user's first timed listen and at every listen more
    than gap_minutes after the user's previous listen; listens at the same
    second belong together. Each listen id counts once.
    """
    gap = gap_minutes * 60
    listens = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at",
                                              "source_file")))
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("listened_at_ts"))
    rows = listens.select("user_name", seconds.alias("t"), F.floor(seconds / 3600).alias("slice"))

    in_slice = Window.partitionBy("user_name", "slice").orderBy("t")
    over_slices = Window.partitionBy("user_name").orderBy("slice")
    slices = rows.groupBy("user_name", "slice").agg(F.max("t").alias("last_t"))
    slices = slices.select("user_name", "slice", F.lag("last_t").over(over_slices).alias("before_t"))
    marked = (rows.join(slices, ["user_name", "slice"])
              .withColumn("prev", F.coalesce(F.lag("t").over(in_slice), F.col("before_t")))
              .withColumn("start", F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap), F.col("t"))))
    # The newest session start seen so far in the slice, else the one carried from earlier slices.
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    starts = marked.groupBy("user_name", "slice").agg(F.max("start").alias("slice_start"))
    carried = starts.select(
        "user_name", "slice",
        F.last("slice_start", ignorenulls=True).over(over_slices.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"))
    sessions = (marked.join(carried, ["user_name", "slice"])
                .select("user_name", "t", F.coalesce(F.max("start").over(so_far), F.col("carried")).alias("session")))
    per_session = sessions.groupBy("user_name", "session").agg(
        F.count(F.lit(1)).alias("n"), (F.max("t") - F.col("session")).alias("length"))
    return (per_session.groupBy("user_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("n").cast("bigint").alias("listens"),
        F.max("length").cast("bigint").alias("longest_session_seconds"),
        F.max("n").cast("bigint").alias("longest_session_listens"),
        F.avg("n").cast("double").alias("mean_session_listens"))
        .orderBy("user_name"))


def user_listening_sessions(spark, tables_dir, gap_minutes: int = DEFAULT_GAP_MINUTES):
    return user_listening_sessions_of(tables.listen_log(spark, tables_dir), gap_minutes)
