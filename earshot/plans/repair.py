"""Repair of a stored fact table, so that it meets all its constraints.

A row's user, time in seconds and track are taken as true. The other columns
follow from them, whatever was stored. Rows that cannot be mended are set aside
with the reason, so that nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import listen_id
from ..functions.timefns import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND, epoch_to_utc_wall
from ..schemas import LISTEN_COLUMNS, STORED_LISTEN_COLUMNS
from ..session import scratch_path
from ..sources import tables
from ..sources.layout import write_by_listen_date
from .listens import dedupe_listens

REASON = "set_aside_because"


def with_fault(log: DataFrame, track: DataFrame) -> DataFrame:
    """The rows with the reason why they cannot be mended, else NULL."""
    known = track.select("track_key").distinct().withColumn("_known", F.lit(True))
    fault = (F.when(F.col("user_name").isNull(), "no_user")
             .when(F.col("listened_at").isNull(), "no_time")
             .when(~F.col("listened_at").between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), "bad_time")
             .when(F.col("track_key").isNull(), "no_track")
             .when(F.col("_known").isNull(), "unknown_track"))
    return log.join(known, "track_key", "left").select(*LISTEN_COLUMNS, fault.alias(REASON))


def mended_listens(faults: DataFrame) -> DataFrame:
    """One row per listen id: times and ids computed anew, then the row of the first load."""
    good = faults.where(F.col(REASON).isNull()).select(
        listen_id().alias("listen_id"), "user_name", "listened_at", epoch_to_utc_wall("listened_at").alias("listened_at_ts"),
        "track_key", "source_file", "ingested_at")
    return dedupe_listens(good).select(*STORED_LISTEN_COLUMNS)


def repair_stored_listens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired fact table to ``out_dir/listens`` and the other rows to ``out_dir/set_aside``; the former, read back."""
    out_dir = (out_dir or scratch_path(spark, "listen-repair")).rstrip("/")
    faults = with_fault(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir))
    faults.where(F.col(REASON).isNotNull()).write.parquet(f"{out_dir}/set_aside")
    return write_by_listen_date(mended_listens(faults), f"{out_dir}/listens")
