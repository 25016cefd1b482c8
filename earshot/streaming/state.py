"""Small helpers for state folders kept by streaming jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a completed write (a _SUCCESS marker) below folder/batch_id=N."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{BATCH}="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"))


def latest_committed_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """The newest completed batch id below batch_id, or None.

    Batch ids run in sequence, so batch_id - 1 is checked first and the folder
    is listed only when that one is missing.
    """
    if batch_id > 0 and _committed(spark, batch_path(folder, batch_id - 1)):
        return batch_id - 1
    earlier = [b for b in committed_batches(spark, folder) if b < batch_id]
    return earlier[-1] if earlier else None


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH}={batch_id}"


def batch_load_time(spark: SparkSession, folder: str, batch_id: int) -> dt.datetime:
    """The load time of a micro-batch, fixed when it first runs so that a replay reuses it."""
    path = batch_path(folder, batch_id)
    if _committed(spark, path):
        return _from_micros(spark.read.parquet(path).first()["load_micros"])
    # Load times name a load's folders, so each new batch's must be later than every earlier batch's.
    micros = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    previous = latest_committed_before(spark, folder, batch_id)
    if previous is not None:
        micros = max(micros, spark.read.parquet(batch_path(folder, previous)).first()["load_micros"] + 1)
    spark.range(1).selectExpr(f"{micros}L AS load_micros").coalesce(1).write.mode("overwrite").parquet(path)
    return _from_micros(micros)


def _from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a file stream over a folder or a single file.

    Spark streams files from a folder; a single file is read as its folder
    with a filter that admits only that file name.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def qualified_path(spark: SparkSession, path: str) -> str:
    """A folder's path as the file listings of Spark write it."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")
