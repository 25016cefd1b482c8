"""The listen facts as reports see them: one row per listen id.

Loads without enforced keys can leave a listen id stored twice (a later
re-send under another source). Reports count each listen once, keeping the
row of the first load: the earliest ingested_at, then the smallest
source_file by UTF-8 bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import utc_date
from ..operators.grouping import first_per_group


def with_listen_date(df: DataFrame) -> DataFrame:
    return df.withColumn("listen_date", utc_date("listened_at_ts"))


# When rows of one listen id share their load time and source, these columns
# (those present) decide, so that every run and every retried task keeps the same row.
TIE_BREAKERS = ["user_name", "listened_at_ts", "listened_at", "track_key"]


def dedupe_listens(log: DataFrame) -> DataFrame:
    """One row per listen_id (the first load's row), with listen_date added.

    Spark prunes the columns a report does not use below the window, and
    limits each listen id to one row before the shuffle.
    """
    order = ["ingested_at", "source_file"] + [c for c in TIE_BREAKERS if c in log.columns]
    first = first_per_group(log, ["listen_id"], order)
    return with_listen_date(first)


def timed(listens: DataFrame) -> DataFrame:
    return listens.where(F.col("listened_at_ts").isNotNull())


def _day(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """Literal UTC wall-clock bounds [day, day + 1) of a calendar day."""
    d = _day(day)
    start = dt.datetime.combine(d, dt.time())
    return F.lit(start).cast("timestamp_ntz"), F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")


def listens_of_day(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Deduplicated listens of one UTC day, reading only candidate listen ids.

    A stored duplicate can hold another time than the row that wins, so the
    winner is chosen among all rows of the ids that have any row in the day;
    the day filter itself reaches the Parquet scan.
    """
    start, end = day_bounds(day)
    in_day = (F.col("listened_at_ts") >= start) & (F.col("listened_at_ts") < end)
    candidate_ids = log.where(in_day).select("listen_id").distinct()
    rows = log.join(candidate_ids, "listen_id", "left_semi")
    return dedupe_listens(rows).where(in_day)
