"""Integrity checks of the stored tables, and the repairs they call for.

Parquet enforces no keys, so each check returns the rows that break a key of
the warehouse schema; the health report counts them all in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import listen_id
from ..operators.integrity import check_foreign_key, check_not_null, check_primary_key
from ..schemas import STORED_LISTEN_COLUMNS
from ..session import scratch_path
from ..sources import tables
from ..sources.layout import write_by_listen_date
from .listens import dedupe_listens, with_listen_date

REQUIRED_LISTEN_COLUMNS = ["user_name", "listened_at", "track_key"]
HEALTH_COUNTS = ["listen_rows", "track_rows", "quarantine_rows", "duplicate_listen_ids", "null_required_listens",
                 "orphan_listens", "inconsistent_listen_ids", "duplicate_track_keys", "duplicate_quarantine_keys"]


def check_listen_id_unique_of(log: DataFrame) -> DataFrame:
    return check_primary_key(log.select("listen_id"), ["listen_id"]).select(
        "listen_id", F.col("n_rows").cast("bigint"))


def check_track_key_unique_of(track: DataFrame) -> DataFrame:
    return check_primary_key(track.select("track_key"), ["track_key"]).select(
        "track_key", F.col("n_rows").cast("bigint"))


def check_quarantine_key_unique_of(quarantine: DataFrame) -> DataFrame:
    return check_primary_key(quarantine.select("source_file", "line_number"), ["source_file", "line_number"]).select(
        "source_file", "line_number", F.col("n_rows").cast("bigint"))


def check_listen_not_null_of(log: DataFrame) -> DataFrame:
    return check_not_null(log, REQUIRED_LISTEN_COLUMNS, ["listen_id", "source_file"])


def check_listen_track_orphans_of(log: DataFrame, track: DataFrame) -> DataFrame:
    return check_foreign_key(log.select("listen_id", "track_key", "source_file"), track, "track_key").select(
        "listen_id", "track_key", "source_file")


def _has_required() -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in REQUIRED_LISTEN_COLUMNS])


def _expected_id() -> Column:
    return listen_id("user_name", "listened_at", "track_key")


def check_listen_id_consistency_of(log: DataFrame) -> DataFrame:
    """Rows whose listen_id is not the hash of their own user, time and track key."""
    return (log.where(_has_required()).select("listen_id", _expected_id().alias("expected_listen_id"), "source_file")
            .where(~F.col("listen_id").eqNullSafe(F.col("expected_listen_id"))))


def _key_counts(df: DataFrame, keys: list[str], rows: str, repeated: str, **violations: Column) -> DataFrame:
    """(metric, value) rows from one scan: all rows, keys held by several rows, and rows that meet each condition."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias(rows), *[F.count_if(c).alias(v) for v, c in violations.items()])
    totals = per_key.agg(F.count_if(F.col(rows) > 1).alias(repeated), *[F.sum(c).alias(c) for c in (rows, *violations)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in totals.columns])))


def warehouse_health_report_of(log: DataFrame, track: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row of row counts and violation counts.

    Each table is scanned once for its own counts, and once more for the
    orphans; the (metric, value) rows become columns in one final aggregate.
    """
    stacked = _key_counts(
        log, ["listen_id"], "listen_rows", "duplicate_listen_ids", null_required_listens=~_has_required(),
        inconsistent_listen_ids=_has_required() & ~F.col("listen_id").eqNullSafe(_expected_id()))
    stacked = stacked.unionByName(_key_counts(track, ["track_key"], "track_rows", "duplicate_track_keys"))
    stacked = stacked.unionByName(
        _key_counts(quarantine, ["source_file", "line_number"], "quarantine_rows", "duplicate_quarantine_keys"))
    stacked = stacked.unionByName(check_listen_track_orphans_of(log, track).agg(
        F.lit("orphan_listens").alias("metric"), F.count("*").alias("value")))
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0))
                         .cast("bigint").alias(name) for name in HEALTH_COUNTS])


def dedupe_stored_listens_of(log: DataFrame) -> DataFrame:
    return dedupe_listens(log).select(*STORED_LISTEN_COLUMNS)


# ---------------------------------------------------------------- jobs over a tables folder

def check_listen_id_unique(spark, tables_dir):
    return check_listen_id_unique_of(tables.listen_log(spark, tables_dir))


def check_track_key_unique(spark, tables_dir):
    return check_track_key_unique_of(tables.track_dim(spark, tables_dir))


def check_quarantine_key_unique(spark, tables_dir):
    return check_quarantine_key_unique_of(tables.quarantine_log(spark, tables_dir))


def check_listen_not_null(spark, tables_dir):
    return check_listen_not_null_of(tables.listen_log(spark, tables_dir))


def check_listen_track_orphans(spark, tables_dir):
    return check_listen_track_orphans_of(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir))


def check_listen_id_consistency(spark, tables_dir):
    return check_listen_id_consistency_of(tables.listen_log(spark, tables_dir))


def warehouse_health_report(spark, tables_dir):
    return warehouse_health_report_of(tables.listen_log(spark, tables_dir), tables.track_dim(spark, tables_dir),
                                      tables.quarantine_log(spark, tables_dir))


def dedupe_stored_listens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table repaired to one row per listen id; read it back."""
    dest = out_dir or scratch_path(spark, "listen_log_deduped")
    return write_by_listen_date(dedupe_stored_listens_of(tables.listen_log(spark, tables_dir)), dest)


def repartition_listen_log_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the fact table laid out by listen date, every row kept; read it back."""
    dest = out_dir or scratch_path(spark, "listen_log_by_day")
    log = tables.listen_log(spark, tables_dir)
    return write_by_listen_date(with_listen_date(log).select(*STORED_LISTEN_COLUMNS), dest)
