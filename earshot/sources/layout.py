"""Writing the fact table laid out by listen date.

Day-bounded reports filter on listen_date, which is then a partition column,
so they read only their days' folders. The new layout is written beside the
destination and moved into place only once Spark has committed it, so a
reader never sees a half-written table; an older layout at the destination is
moved aside, not deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pyspark.sql import types as T

from .. import schemas

STORED_LISTENS = T.StructType(list(schemas.LISTENS.fields) + [T.StructField("listen_date", T.DateType())])


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_by_listen_date(spark, path: str) -> DataFrame:
    return spark.read.schema(STORED_LISTENS).option("basePath", path).parquet(path)


def write_by_listen_date(facts: DataFrame, dest: str) -> DataFrame:
    """Write facts partitioned by listen_date (NULL dates in their own folder); read them back.

    Rows are range-partitioned on (date, user, time) before the write, so each
    task writes few date folders and a busy day, or a busy user within it, is
    split over several tasks instead of landing in one. Sorted rows keep the
    Parquet statistics tight for user and time filters.
    """
    spark = facts.sparkSession
    dest = dest.rstrip("/")
    tag = uuid.uuid4().hex[:12]
    incoming = f"{dest}.incoming-{tag}"
    (facts.select(*STORED_LISTENS.fieldNames())
     .repartitionByRange("listen_date", "user_name", "listened_at")
     .sortWithinPartitions("listen_date", "user_name", "listened_at")
     .write.mode("errorifexists").partitionBy("listen_date").parquet(incoming))
    fs, dest_path = _fs(spark, dest)
    _, incoming_path = _fs(spark, incoming)
    if fs.exists(dest_path):
        _, aside = _fs(spark, f"{dest}.replaced-{tag}")
        if not fs.rename(dest_path, aside):
            raise OSError(f"could not move the old layout aside: {dest}")
    if not fs.rename(incoming_path, dest_path):
        raise OSError(f"could not move the new layout into place: {dest}")
    return read_by_listen_date(spark, dest)
