"""Listening reports kept current while stored listens arrive as a stream.

Each micro-batch of fact rows is merged into two state tables in a folder the
job owns, then the report is recomputed from the compact one:

* ``winners/batch_id=N``  per listen id, the row that counts (earliest load,
  then smallest source), written only when a batch brings a better row;
* ``user_days/batch_id=N``  listens per user and date (NULL for untimed),
  the previous snapshot plus this batch's +1/-1 changes.

So a listen id that arrives again, in any batch and at any delay, counts
once, and a late copy from an earlier load moves the listen to its own day.
No state is dropped by age. The report of batch N is written to
``report/batch_id=N``. Every write belongs to its batch id and replaces only
that batch's folder, and each batch reads state of earlier batches only, so a
batch replayed after a restart produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import utc_date
from ..operators.grouping import first_per_group, top_k
from ..plans.reports import (_daily_from_user_days, new_users_from_user_days,
                             rolling_active_users_from_user_days)
from ..schemas import LISTENS
from ..session import scratch_path
from .state import BATCH, batch_path, committed_batches, latest_committed_before, stream_source

_WINNER_COLUMNS = ["listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file"]
# The order that picks the row of a listen id, as in the batch reports; ties
# that remain cannot change a user's day.
_RANK = ["ingested_at", "source_file", "user_name", "listened_at_ts"]

Report = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- reports from the user-day snapshot

def user_days_of(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("listen_date").isNotNull()).select(F.col("listen_date").alias("date"), "user_name")


def daily_active_report(snapshot: DataFrame) -> DataFrame:
    return _daily_from_user_days(user_days_of(snapshot))


def rolling_active_report(days: int = 7) -> Report:
    def report(snapshot: DataFrame) -> DataFrame:
        return rolling_active_users_from_user_days(user_days_of(snapshot), days)
    return report


def top_users_report(k: int = 10) -> Report:
    def report(snapshot: DataFrame) -> DataFrame:
        per_user = snapshot.groupBy("user_name").agg(F.sum("listens").cast("bigint").alias("songs_listened"))
        return top_k(per_user, [F.desc("songs_listened"), F.asc("user_name")], k)
    return report


def user_daily_counts_report(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("user_name", "listen_date", F.col("listens").cast("bigint"))


def new_users_report(snapshot: DataFrame) -> DataFrame:
    return new_users_from_user_days(user_days_of(snapshot))


# ---------------------------------------------------------------- the stream

class ListenReportStream:
    """Maintains the winner and user-day state of a listen stream and one report."""

    def __init__(self, spark: SparkSession, root: str, report: Report):
        self.spark = spark
        self.root = root.rstrip("/")
        self.report = report

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_batches(self, name: str, schema: str, before: int) -> DataFrame:
        done = [b for b in committed_batches(self.spark, self._folder(name)) if b < before]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[batch_path(self._folder(name), b) for b in done])

    def _snapshot_before(self, batch_id: int) -> DataFrame:
        schema = "user_name STRING, listen_date DATE, listens BIGINT"
        latest = latest_committed_before(self.spark, self._folder("user_days"), batch_id)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(batch_path(self._folder("user_days"), latest))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*_WINNER_COLUMNS)
        candidates = first_per_group(rows, ["listen_id"], _RANK)
        winner_schema = ("listen_id STRING, user_name STRING, listened_at_ts TIMESTAMP_NTZ, ingested_at TIMESTAMP, "
                         "source_file STRING")
        earlier = self._read_batches("winners", winner_schema, batch_id)
        previous = first_per_group(earlier.join(candidates.select("listen_id"), "listen_id", "left_semi"),
                                   ["listen_id"], _RANK)
        prev = previous.select("listen_id", *[F.col(c).alias(f"p_{c}") for c in _WINNER_COLUMNS[1:]])
        joined = candidates.join(prev, "listen_id", "left")
        better = (F.col("p_ingested_at").isNull()
                  | (F.struct(*_RANK) < F.struct(*[F.col(f"p_{c}") for c in _RANK])))
        changed = joined.where(better).persist()
        try:
            changed.select(*_WINNER_COLUMNS).write.mode("overwrite").parquet(
                batch_path(self._folder("winners"), batch_id))
            deltas = changed.select("user_name", utc_date("listened_at_ts").alias("listen_date"),
                                    F.lit(1).alias("delta")).unionByName(
                changed.where(F.col("p_ingested_at").isNotNull()).select(
                    F.col("p_user_name").alias("user_name"), utc_date("p_listened_at_ts").alias("listen_date"),
                    F.lit(-1).alias("delta")))
            snapshot = (self._snapshot_before(batch_id).select("user_name", "listen_date",
                                                               F.col("listens").alias("delta"))
                        .unionByName(deltas)
                        .groupBy("user_name", "listen_date").agg(F.sum("delta").cast("bigint").alias("listens"))
                        .where(F.col("listens") != 0))
            snapshot.write.mode("overwrite").parquet(batch_path(self._folder("user_days"), batch_id))
        finally:
            changed.unpersist()
        current = self.spark.read.parquet(batch_path(self._folder("user_days"), batch_id))
        self.report(current).write.mode("overwrite").parquet(batch_path(self._folder("report"), batch_id))

    def result(self) -> DataFrame:
        """The report after the newest completed micro-batch."""
        done = committed_batches(self.spark, self._folder("report"))
        if not done:
            return self.report(self.spark.createDataFrame([], "user_name STRING, listen_date DATE, listens BIGINT"))
        return self.spark.read.parquet(batch_path(self._folder("report"), done[-1]))

    def run(self, source: str, max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
        """Process every file now in ``source`` (a Parquet folder of fact rows), then stop.

        Progress is kept in ``checkpoint``; running again with the same folder
        resumes after the last committed micro-batch.
        """
        folder, only = stream_source(self.spark, source)
        reader = self.spark.readStream.schema(LISTENS)
        if only:
            reader = reader.option("pathGlobFilter", only)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(folder).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint or self._folder("progress"))
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        return self.result()


def run_listen_report(spark: SparkSession, source: str, report: Report, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = ListenReportStream(spark, root or scratch_path(spark, "listen-stream"), report)
    return stream.run(source, max_files_per_trigger)


def _listen_log_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/listen_log.parquet"


# ---------------------------------------------------------------- jobs over a tables folder

def stream_daily_active_users(spark, tables_dir, source: str | None = None):
    return run_listen_report(spark, source or _listen_log_path(tables_dir), daily_active_report)


def stream_rolling_active_users(spark, tables_dir, days: int = 7, source: str | None = None):
    return run_listen_report(spark, source or _listen_log_path(tables_dir), rolling_active_report(days))


def stream_top_users(spark, tables_dir, k: int = 10, source: str | None = None):
    return run_listen_report(spark, source or _listen_log_path(tables_dir), top_users_report(k))


def stream_user_daily_listen_counts(spark, tables_dir, source: str | None = None):
    return run_listen_report(spark, source or _listen_log_path(tables_dir), user_daily_counts_report)


def stream_new_users_per_day(spark, tables_dir, source: str | None = None):
    return run_listen_report(spark, source or _listen_log_path(tables_dir), new_users_report)


__all__ = ["ListenReportStream", "run_listen_report", BATCH]
