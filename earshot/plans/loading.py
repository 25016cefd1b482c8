"""What one load of export lines computes, before anything is written.

A batch of export lines (source_file, line_number, line) is classified once;
the classified rows feed the quarantine, the staging rows, the track merge and
the new facts. Every function here is a pure DataFrame transformation of the
batch and the stored tables, so the same plans serve the warehouse writer, the
streaming loader and the reports about a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonlines import (REASON_UNDECODABLE, STATUS_CORRUPT, STATUS_REJECTED, STATUS_STAGED, classify_lines,
                                   with_keys)
from ..functions.timefns import utc_date
from ..operators.merging import fold_sources, greatest_per_key, upsert
from ..schemas import LISTEN_COLUMNS, TRACK_ATTRIBUTES
from .listens import dedupe_listens, timed, with_listen_date

TRACK_COLUMNS = ["track_key"] + TRACK_ATTRIBUTES

STAGING_COLUMNS = ["source_file", "user_name", "listened_at", "listened_at_ts", "artist_name", "track_name",
                   "release_name", "recording_msid", "artist_msid", "release_msid", "track_key", "listen_id"]

# Load time used when a caller gives none: the day after the newest export events.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def load_time_literal(load_time: dt.datetime | None = None) -> Column:
    """A TIMESTAMP literal for a load time; naive datetimes are read as UTC."""
    t = load_time or DEFAULT_LOAD_TIME
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- classification and staging

def classified_lines(batch: DataFrame) -> DataFrame:
    """Every export line with status, reason and (for staged lines) fields and keys."""
    return with_keys(classify_lines(batch))


def classify_export_lines_of(batch: DataFrame) -> DataFrame:
    return classify_lines(batch.select("source_file", "line_number", "line")).select(
        "source_file", "line_number", "status", "reason")


def staged_rows(classified: DataFrame) -> DataFrame:
    """Staged lines as staging rows, line_number kept for tracing."""
    return classified.where(F.col("status") == STATUS_STAGED).select(*STAGING_COLUMNS, "line_number")


def staged_listens_of(batch: DataFrame) -> DataFrame:
    return staged_rows(classified_lines(batch)).select(*STAGING_COLUMNS)


def compute_listen_keys_of(batch: DataFrame) -> DataFrame:
    return staged_rows(classified_lines(batch)).select("source_file", "line_number", "track_key", "listen_id")


def batch_distinct_tracks_of(staged: DataFrame) -> DataFrame:
    """Distinct attribute tuples with their key; NULL equals NULL, '' differs from NULL."""
    return staged.select(*TRACK_COLUMNS).distinct()


def line_bytes() -> Column:
    """All bytes of a line in lowercase hexadecimal."""
    return F.lower(F.hex(F.col("line").cast("binary")))


def undecodable_lines_of(batch: DataFrame) -> DataFrame:
    """The lines whose bytes are not valid UTF-8, whatever else is wrong with them."""
    return batch.where(~F.is_valid_utf8("line")).select(
        "source_file", "line_number", F.lit(REASON_UNDECODABLE).alias("reason"), line_bytes().alias("raw_hex"))


def corrupt_rows(classified: DataFrame) -> DataFrame:
    """Corrupt lines, one per (source_file, line_number), with a fault description.

    A line that is not UTF-8 is no text; its bytes are kept in hexadecimal.
    """
    text = F.when(F.col("reason") == REASON_UNDECODABLE, line_bytes()).otherwise(F.col("line"))
    return (classified.where(F.col("status") == STATUS_CORRUPT)
            .select("source_file", "line_number", text.alias("raw_json"),
                    F.col("reason").alias("error_message"))
            .dropDuplicates(["source_file", "line_number"]))


# ---------------------------------------------------------------- merges

def append_quarantine_rows(classified: DataFrame, quarantine: DataFrame, load_time: Column) -> DataFrame:
    """Corrupt lines whose (source_file, line_number) the quarantine lacks.

    Stored rows win: a re-delivered source that now has other text at a
    stored line number adds nothing for it.
    """
    stored = quarantine.select("source_file", "line_number")
    return (corrupt_rows(classified).join(stored, ["source_file", "line_number"], "left_anti")
            .select("source_file", "line_number", "raw_json", F.lit(False).alias("parsed_ok"),
                    "error_message", load_time.alias("ingested_at")))


def incoming_tracks(staged: DataFrame) -> DataFrame:
    """The batch's track attributes as merged source by source, in source order."""
    return fold_sources(staged, ["track_key"], TRACK_ATTRIBUTES, "source_file")


def track_changes(staged: DataFrame, track: DataFrame) -> DataFrame:
    """Track rows a load writes: new keys, and stored keys whose attributes change."""
    incoming = incoming_tracks(staged)
    stored = track.select("track_key", F.lit(True).alias("_stored"),
                          *[F.col(c).alias(f"_s_{c}") for c in TRACK_ATTRIBUTES])
    joined = incoming.join(stored, "track_key", "left")
    merged = {c: F.coalesce(F.col(c), F.col(f"_s_{c}")) for c in TRACK_ATTRIBUTES}
    changed = F.col("_stored").isNull()
    for c in TRACK_ATTRIBUTES:
        changed = changed | ~merged[c].eqNullSafe(F.col(f"_s_{c}"))
    return joined.where(changed).select("track_key", *[merged[c].alias(c) for c in TRACK_ATTRIBUTES])


def upsert_track_dimension_of(staged: DataFrame, track: DataFrame) -> DataFrame:
    """The whole track table after merging the batch: one row per key."""
    return upsert(track, incoming_tracks(staged), ["track_key"], TRACK_ATTRIBUTES)


def upsert_recordings_of(staged: DataFrame, track: DataFrame) -> DataFrame:
    """A dimension with one row per recording id: that of the stored tracks, merged with the batch.

    A track's key changes when an attribute appears; a recording's does not, so
    later loads fill in what earlier ones lacked. Rows without an id take no part.
    """
    key, attributes = TRACK_ATTRIBUTES[:1], TRACK_ATTRIBUTES[1:]
    named = F.col(key[0]) != ""
    return upsert(greatest_per_key(track.where(named), key, attributes),
                  fold_sources(staged.where(named), key, attributes, "source_file"), key, attributes)


def new_fact_rows(staged: DataFrame, stored_ids: DataFrame, load_time: Column) -> DataFrame:
    """One row per staged listen id absent from the stored ids.

    The smallest source that stages an id gives its source_file. The stored
    side is pruned to the batch's ids with a semi-join first, so Spark can
    filter the fact scan with a runtime Bloom filter and shuffles only the
    ids that can match.
    """
    batch_ids = staged.select("listen_id").distinct()
    seen = stored_ids.select("listen_id").join(batch_ids, "listen_id", "left_semi").distinct()
    firsts = (staged.groupBy("listen_id").agg(F.min(F.struct(
        "source_file", "user_name", "listened_at", "listened_at_ts", "track_key")).alias("_f")))
    return (firsts.join(seen, "listen_id", "left_anti")
            .select("listen_id", "_f.user_name", "_f.listened_at", "_f.listened_at_ts", "_f.track_key",
                    "_f.source_file", load_time.alias("ingested_at"))
            .withColumn("listen_date", utc_date("listened_at_ts")))


def append_new_listens_of(batch: DataFrame, log: DataFrame, load_time: Column) -> DataFrame:
    return new_fact_rows(staged_rows(classified_lines(batch)), log, load_time)


def facts_after_load(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The fact table after a load: stored rows unchanged plus the new rows."""
    return with_listen_date(log.select(*LISTEN_COLUMNS)).unionByName(new_rows.select(*LISTEN_COLUMNS, "listen_date"))


def load_summary_of(classified: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per source: lines, staged, inserted, corrupted, rejected (lines = the other three but inserted)."""
    per_status = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == STATUS_STAGED).alias("staged"),
        F.count_if(F.col("status") == STATUS_CORRUPT).alias("corrupted"),
        F.count_if(F.col("status") == STATUS_REJECTED).alias("rejected"))
    inserted = new_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
    return (per_status.join(inserted, "source_file", "left")
            .select("source_file", F.col("lines").cast("bigint"), F.col("staged").cast("bigint"),
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                    F.col("corrupted").cast("bigint"), F.col("rejected").cast("bigint"))
            .orderBy("source_file"))


# ---------------------------------------------------------------- reports about a load

def load_affected_days_of(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per date of new facts: new listens, newly active users, listens already stored."""
    new = new_rows.where(F.col("listen_date").isNotNull())
    days = new.select("listen_date").distinct()
    stored = timed(dedupe_listens(log.select("listen_id", "user_name", "listened_at_ts", "ingested_at",
                                             "source_file")))
    stored_on_days = stored.join(days, "listen_date", "left_semi")
    stored_counts = stored_on_days.groupBy("listen_date").agg(F.count(F.lit(1)).alias("stored_listens"))
    # Any stored row puts its user on the date, duplicates included.
    stored_user_days = (with_listen_date(log.select("user_name", "listened_at_ts"))
                        .where(F.col("listen_date").isNotNull())
                        .select("listen_date", "user_name").distinct())
    new_users = (new.select("listen_date", "user_name").distinct()
                 .join(stored_user_days, ["listen_date", "user_name"], "left_anti")
                 .groupBy("listen_date").agg(F.count(F.lit(1)).alias("new_active_users")))
    counts = new.groupBy("listen_date").agg(F.count(F.lit(1)).alias("new_listens"))
    return (counts.join(new_users, "listen_date", "left").join(stored_counts, "listen_date", "left")
            .select("listen_date", F.col("new_listens").cast("bigint"),
                    F.coalesce("new_active_users", F.lit(0)).cast("bigint").alias("new_active_users"),
                    F.coalesce("stored_listens", F.lit(0)).cast("bigint").alias("stored_listens"))
            .orderBy("listen_date"))


def new_users_in_load_of(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    stored_users = log.select("user_name").distinct()
    return (new_rows.join(stored_users, "user_name", "left_anti")
            .groupBy("user_name").agg(F.min("listened_at_ts").alias("first_listened_at"),
                                      F.count(F.lit(1)).alias("new_listens"))
            .select("user_name", "first_listened_at", F.col("new_listens").cast("bigint")))


def redelivered_source_missing_listens_of(staged: DataFrame, batch_sources: DataFrame, log: DataFrame) -> DataFrame:
    """Stored listens of re-delivered sources that the new delivery no longer stages.

    A listen belongs to the source of its winning row, which may lie in
    another source; so every row of each candidate id takes part in the
    choice, while only ids with a row in a batch source are read twice.
    """
    sources = batch_sources.select("source_file").distinct()
    cols = ["listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file"]
    candidate_ids = log.join(sources, "source_file", "left_semi").select("listen_id").distinct()
    stored = (dedupe_listens(log.select(*cols).join(candidate_ids, "listen_id", "left_semi"))
              .join(sources, "source_file", "left_semi"))
    kept = staged.select("source_file", "listen_id").distinct()
    return (stored.join(kept, ["source_file", "listen_id"], "left_anti")
            .select("listen_id", "source_file", "user_name", "listened_at_ts"))


def duplicate_events_in_batch_of(staged: DataFrame, log: DataFrame) -> DataFrame:
    copies = (staged.groupBy("listen_id").agg(F.count(F.lit(1)).alias("copies"),
                                              F.count_distinct("source_file").alias("sources"))
              .where(F.col("copies") > 1))
    stored = log.select("listen_id").join(copies.select("listen_id"), "listen_id", "left_semi").distinct()
    return (copies.join(stored.withColumn("stored", F.lit(True)), "listen_id", "left")
            .select("listen_id", F.col("copies").cast("bigint"), F.col("sources").cast("bigint"),
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def _track_pool(staged: DataFrame, track: DataFrame) -> DataFrame:
    return (batch_distinct_tracks_of(staged).withColumn("_in_dim", F.lit(False))
            .unionByName(track.select(*TRACK_COLUMNS).withColumn("_in_dim", F.lit(True))))


def recording_key_variants_of(staged: DataFrame, track: DataFrame) -> DataFrame:
    pool = _track_pool(staged, track).where(F.col("recording_msid").isNotNull())
    per_key = pool.groupBy("recording_msid", "track_key").agg(F.max("_in_dim").alias("stored"))
    return (per_key.groupBy("recording_msid").agg(
        F.count(F.lit(1)).alias("track_keys"), F.count_if(F.col("stored")).alias("stored_keys"))
        .where(F.col("track_keys") > 1)
        .select("recording_msid", F.col("track_keys").cast("bigint"), F.col("stored_keys").cast("bigint")))


def track_key_collisions_of(staged: DataFrame, track: DataFrame) -> DataFrame:
    pool = _track_pool(staged, track)
    tuples = pool.groupBy(*TRACK_COLUMNS).agg(F.max("_in_dim").alias("_in_dim"))
    return (tuples.groupBy("track_key").agg(F.count(F.lit(1)).alias("variants"),
                                            F.max("_in_dim").alias("in_dim"))
            .where(F.col("variants") > 1)
            .select("track_key", F.col("variants").cast("bigint"), "in_dim"))
