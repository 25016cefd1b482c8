"""Load jobs over a tables folder.

The folder holds the batch (``export_lines``) and the stored tables
(``listen_log``, ``track_dim``, ``quarantine_log``). Jobs that only compute
read them directly. Jobs that write open a new warehouse below the session's
shared checkpoint folder, with the folder's stored tables as its read-only
seed, so the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import exports, tables
from ..sources.warehouse import LoadInterrupted, Warehouse
from . import loading
from .reports import daily_active_users_of


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.export_lines(spark, tables_dir)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.staged_rows(loading.classified_lines(_batch(spark, tables_dir)))


def _new_rows(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    return loading.new_fact_rows(_staged(spark, tables_dir), tables.listen_log(spark, tables_dir),
                                 loading.load_time_literal(load_time))


def new_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A fresh warehouse in the shared scratch folder, seeded by the folder's stored tables."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), seed_dir=tables_dir)


# ---------------------------------------------------------------- pure computations of a batch

def classify_export_lines(spark, tables_dir):
    return loading.classify_export_lines_of(_batch(spark, tables_dir))


def staged_listens(spark, tables_dir):
    return _staged(spark, tables_dir).select(*loading.STAGING_COLUMNS)


def compute_listen_keys(spark, tables_dir):
    return _staged(spark, tables_dir).select("source_file", "line_number", "track_key", "listen_id")


def batch_distinct_tracks(spark, tables_dir):
    return loading.batch_distinct_tracks_of(_staged(spark, tables_dir))


def append_quarantine(spark, tables_dir, load_time: dt.datetime | None = None):
    return loading.append_quarantine_rows(loading.classified_lines(_batch(spark, tables_dir)),
                                          tables.quarantine_log(spark, tables_dir),
                                          loading.load_time_literal(load_time))


def upsert_track_dimension(spark, tables_dir):
    return loading.upsert_track_dimension_of(_staged(spark, tables_dir), tables.track_dim(spark, tables_dir))


def upsert_recordings(spark, tables_dir):
    return loading.upsert_recordings_of(_staged(spark, tables_dir), tables.track_dim(spark, tables_dir))


def append_new_listens(spark, tables_dir, load_time: dt.datetime | None = None):
    return _new_rows(spark, tables_dir, load_time)


def daily_active_users_after_load(spark, tables_dir, load_time: dt.datetime | None = None):
    after = loading.facts_after_load(tables.listen_log(spark, tables_dir), _new_rows(spark, tables_dir, load_time))
    return daily_active_users_of(after)


def load_affected_days(spark, tables_dir, load_time: dt.datetime | None = None):
    return loading.load_affected_days_of(tables.listen_log(spark, tables_dir), _new_rows(spark, tables_dir, load_time))


def new_users_in_load(spark, tables_dir, load_time: dt.datetime | None = None):
    return loading.new_users_in_load_of(tables.listen_log(spark, tables_dir), _new_rows(spark, tables_dir, load_time))


def redelivered_source_missing_listens(spark, tables_dir):
    batch = _batch(spark, tables_dir)
    return loading.redelivered_source_missing_listens_of(
        _staged(spark, tables_dir), batch.select("source_file"), tables.listen_log(spark, tables_dir))


def duplicate_events_in_batch(spark, tables_dir):
    return loading.duplicate_events_in_batch_of(_staged(spark, tables_dir), tables.listen_log(spark, tables_dir))


def recording_key_variants(spark, tables_dir):
    return loading.recording_key_variants_of(_staged(spark, tables_dir), tables.track_dim(spark, tables_dir))


def track_key_collisions(spark, tables_dir):
    return loading.track_key_collisions_of(_staged(spark, tables_dir), tables.track_dim(spark, tables_dir))


# ---------------------------------------------------------------- loads that write

def ingest_export(spark, tables_dir, load_time: dt.datetime | None = None):
    """Load the folder's batch into a new warehouse; the fact table afterwards."""
    wh = new_warehouse(spark, tables_dir)
    wh.ingest(_batch(spark, tables_dir), load_time)
    return wh.listens()


def load_export_files(spark, inputs, tables_dir, load_time: dt.datetime | None = None,
                      source_name: str | None = None, allow_shared_sources: bool = False):
    """Load export files (a folder or a list of files) into a new warehouse seeded by tables_dir.

    Sources are named by their path relative to the folder. Missing or hidden
    files fail while listing, before anything is read or written.
    """
    wh = new_warehouse(spark, tables_dir)
    wh.ingest(exports.checkpointed_lines(spark, exports.list_export_files(spark, inputs, source_name, allow_shared_sources)),
              load_time)
    return wh.listens()


def quarantine_undecodable_lines(spark, inputs, tables_dir, load_time: dt.datetime | None = None):
    """Load export files whose lines may hold bytes that are not UTF-8; those lines, stored before or not.

    They are quarantined, and all other lines are loaded as usual.
    """
    batch = exports.checkpointed_lines(spark, exports.list_export_files(spark, inputs))
    new_warehouse(spark, tables_dir).ingest(batch, load_time)
    return loading.undecodable_lines_of(batch)


def load_summary(spark, tables_dir, load_time: dt.datetime | None = None):
    wh = new_warehouse(spark, tables_dir)
    return wh.ingest(_batch(spark, tables_dir), load_time)


def reload_export(spark, tables_dir, load_time: dt.datetime | None = None,
                  reload_time: dt.datetime | None = None):
    """Load the batch twice; the second load's counters (inserted is 0)."""
    first = load_time or loading.DEFAULT_LOAD_TIME
    second = reload_time or (first + dt.timedelta(days=1))
    wh = new_warehouse(spark, tables_dir)
    batch = _batch(spark, tables_dir)
    wh.ingest(batch, first)
    return wh.ingest(batch, second)


def recover_failed_load(spark, tables_dir, load_time: dt.datetime | None = None, stop_after: str = "tracks"):
    """A load that stops after a write, then runs again to completion; the facts."""
    wh = new_warehouse(spark, tables_dir)
    batch = _batch(spark, tables_dir)
    try:
        wh.ingest(batch, load_time, stop_after=stop_after)
    except LoadInterrupted:
        pass
    wh.ingest(batch, load_time)
    return wh.listens()


def create_warehouse_tables(spark, seed_dir: str | None = None, root: str | None = None):
    """Set up a warehouse at ``root`` over the tables that ``seed_dir`` already has; what it holds afterwards."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"), seed_dir)
    wh.create_tables()
    return wh.describe_tables()
