"""Reading document tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ..session import import_on_workers, stored
from ..sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
UPPER_AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def map_batches(df: DataFrame, function: Callable, schema: str, **settings) -> DataFrame:
    """Apply a function from Arrow batches to Arrow batches to every partition."""
    import_on_workers(df.sparkSession)
    return df.mapInArrow(partial(function, **settings), schema)
