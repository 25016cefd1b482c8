"""Readers for the stored tables of a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files) and is
read with its fixed schema, so that no type is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

EXPORT_LINES = "export_lines"
LISTEN_LOG = "listen_log"
TRACK_DIM = "track_dim"
QUARANTINE_LOG = "quarantine_log"
TRACK_VERSIONS = "track_versions"
EARLIER_LINES = "earlier_lines"

_SCHEMAS = {
    EXPORT_LINES: schemas.EXPORT_LINES,
    LISTEN_LOG: schemas.LISTENS,
    TRACK_DIM: schemas.TRACK,
    QUARANTINE_LOG: schemas.QUARANTINE,
    TRACK_VERSIONS: schemas.TRACK_VERSIONS,
    EARLIER_LINES: schemas.EXPORT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def listen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTEN_LOG)


def track_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACK_DIM)


def quarantine_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUARANTINE_LOG)


def track_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track rows that each load wrote."""
    return read_table(spark, tables_dir, TRACK_VERSIONS)


def earlier_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of sources as they were delivered before."""
    return read_table(spark, tables_dir, EARLIER_LINES)
