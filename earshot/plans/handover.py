"""Stored listens as JSON-lines export files, to back them up or hand them over.

The files have the form that loads read. Loading them into an empty warehouse
gives the same listens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonlines import classify_lines, with_keys
from ..functions.keys import listen_id, track_key
from ..functions.timefns import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND, epoch_to_utc_wall, utc_date
from ..schemas import TRACK_ATTRIBUTES
from ..session import scratch_path
from ..sources import tables

REASONS = ("no_user", "bad_time", "unknown_track", "repeated")


def _listen_id() -> Column:
    return listen_id(track_key_col=track_key())


def _judged(log: DataFrame, tracks: DataFrame) -> DataFrame:
    """Stored listens with their track's attributes and the reason why one cannot be exported, or null."""
    known = tracks.where("track_key is not null").withColumn("_known", F.lit(True))
    in_range = F.col("listened_at").between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    reason = (F.when(F.col("user_name").isNull(), "no_user").when(~F.coalesce(in_range, F.lit(False)), "bad_time")
              .when(F.col("_known").isNull(), "unknown_track"))
    return (log.select("user_name", "listened_at", "track_key").join(known, "track_key", "left")
            .select("user_name", "listened_at", *TRACK_ATTRIBUTES, reason.alias("reason")))


def export_lines_of(log: DataFrame, tracks: DataFrame) -> DataFrame:
    """One line for each listen that can be exported: listen_date and line.

    A NULL attribute is left out of the line; an empty one is written. Rows that
    lead to one listen id give one line, always the same one.

    Rows are dealt out once, by the time of the listen: equal listen ids meet
    there, and each date's lines lie in neighbouring partitions.
    """
    info = F.struct("recording_msid", "artist_msid", "release_msid")
    event = F.struct("user_name", "listened_at", F.struct(
        "artist_name", "track_name", "release_name", info.alias("additional_info")).alias("track_metadata"))
    day = utc_date(epoch_to_utc_wall("listened_at"))
    row = F.struct(F.to_json(event, {"ignoreNullFields": "true"}).alias("line"), day.alias("listen_date"))
    return (_judged(log, tracks).where("reason is null").drop("reason").repartitionByRange("listened_at")
            .select("listened_at", _listen_id().alias("listen_id"), row.alias("row"))
            .groupBy("listened_at", "listen_id").agg(F.min("row").alias("row")).select("row.listen_date", "row.line"))


def write_export(log: DataFrame, tracks: DataFrame, folder: str) -> DataFrame:
    """Write the stored listens below a new folder, with files of their own for each UTC date, and return what the files hold.

    Returns listen_date, listen_id (as a load of the line computes it) and line.
    A busy date is spread over several files.
    """
    lines = export_lines_of(log, tracks)
    lines.write.partitionBy("listen_date").text(folder)
    written = log.sparkSession.read.schema("line STRING, listen_date STRING").text(folder)
    return with_keys(classify_lines(written)).select(F.to_date("listen_date").alias("listen_date"), "listen_id", "line")


def export_omissions_of(log: DataFrame, tracks: DataFrame) -> DataFrame:
    """How many stored rows an export leaves out, by reason, zeros included.

    ``repeated`` counts the rows beyond the first of each listen id.
    """
    judged = _judged(log, tracks)
    failed = judged.where("reason is not null").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    repeated = (judged.where("reason is null").groupBy(_listen_id().alias("listen_id")).agg((F.count(F.lit(1)) - 1).alias("more"))
                .agg(F.coalesce(F.sum("more"), F.lit(0)).alias("rows")).select(F.lit("repeated").alias("reason"), "rows"))
    reasons = log.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, REASONS))).alias("reason"))
    return (reasons.join(failed.unionByName(repeated), "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


# ---------------------------------------------------------------- jobs over a tables folder

def export_listens(spark, tables_dir, folder: str | None = None):
    """Write all stored listens as export files, below the shared scratch folder if none is named."""
    return write_export(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir),
                        folder or scratch_path(spark, "listen-export"))


def export_omissions(spark, tables_dir):
    return export_omissions_of(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir))
