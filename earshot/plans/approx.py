"""Approximate reports with bounded error, for dashboards over very large fact tables.

Distinct users are counted with HyperLogLog sketches (``hll_sketch_agg``):
a sketch is built per group on the map side, only sketches cross the
shuffle, and day sketches are merged (``hll_union_agg``) into trailing
windows without touching listens again. Small groups stay in the sketch's
exact list mode, so long-tail tracks cost a few bytes each, and lgConfigK 14
gives a relative standard error near 0.8% on large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.grouping import top_k
from ..session import checkpoint_root
from ..sources import tables
from .listens import dedupe_listens, timed
from .reports import _user_days, listens_per_user_of, user_daily_listen_counts_of

LG_CONFIG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000

_DEDUPE_COLUMNS = ["listen_id", "user_name", "listened_at_ts", "ingested_at", "source_file"]


def _member(c: str) -> F.Column:
    """The value a sketch counts: the sketch library skips empty strings, and the empty name is a user."""
    return F.concat(F.lit("u"), F.col(c))


def _estimate(sketch_col: str) -> F.Column:
    return F.hll_sketch_estimate(F.col(sketch_col)).cast("double")


def _exact_total(log: DataFrame) -> F.Column:
    return F.lit(_user_days(log).agg(F.count_distinct("user_name")).scalar())


def _day_sketches(log: DataFrame) -> DataFrame:
    listens = timed(dedupe_listens(log.select(*_DEDUPE_COLUMNS)))
    return listens.groupBy(F.col("listen_date").alias("date")).agg(
        F.hll_sketch_agg(_member("user_name"), LG_CONFIG_K).alias("sketch"))


def _share(estimate: F.Column, total: F.Column) -> F.Column:
    return F.when(total > 0, F.lit(100.0) * estimate / total).otherwise(F.lit(0.0))


def approx_daily_active_users_of(log: DataFrame) -> DataFrame:
    total = _exact_total(log)
    days = _day_sketches(log).select("date", _estimate("sketch").alias("number_active_users"))
    return (days.select("date", "number_active_users",
                        _share(F.col("number_active_users"), total).alias("percentage_active_users"))
            .orderBy("date"))


def approx_rolling_active_users_of(log: DataFrame, days: int = 7) -> DataFrame:
    """Trailing-window users from merged day sketches; every calendar day listed.

    The day sketches (one small row per day) are checkpointed to the shared
    folder once, then spread to the days - 1 following days and merged.
    """
    total = _exact_total(log)
    checkpoint_root(log.sparkSession)
    sketches = _day_sketches(log).checkpoint()
    lo, hi = sketches.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return log.sparkSession.createDataFrame(
            [], "date DATE, number_active_users DOUBLE, percentage_active_users DOUBLE")
    spread = sketches.select(
        F.explode(F.sequence("date", F.least(F.date_add("date", days - 1), F.lit(hi)))).alias("date"), "sketch")
    merged = spread.groupBy("date").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    calendar = log.sparkSession.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    estimate = F.coalesce(_estimate("sketch"), F.lit(0.0))
    return (calendar.join(merged, "date", "left")
            .select("date", estimate.alias("number_active_users"))
            .select("date", "number_active_users",
                    _share(F.col("number_active_users"), total).alias("percentage_active_users"))
            .orderBy("date"))


def approx_total_listeners_of(log: DataFrame) -> DataFrame:
    """One sketch over all timed rows: repeated rows never add a user, so no dedupe is needed."""
    timed_rows = log.where(F.col("listened_at_ts").isNotNull())
    return timed_rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg(_member("user_name"), LG_CONFIG_K))
                          .cast("double").alias("total_users"))


def approx_track_listeners_of(log: DataFrame) -> DataFrame:
    listens = dedupe_listens(log.select("listen_id", "user_name", "track_key", "listened_at_ts",
                                        "ingested_at", "source_file"))
    return (listens.where(F.col("track_key").isNotNull())
            .groupBy("track_key").agg(F.count(F.lit(1)).cast("bigint").alias("listens"),
                                      F.hll_sketch_agg(_member("user_name"), LG_CONFIG_K).alias("sketch"))
            .select("track_key", "listens", _estimate("sketch").alias("listeners")))


def approx_top_users_of(log: DataFrame, k: int = 10) -> DataFrame:
    """Top users with counts as doubles.

    Per-user counts are exact: a dense sketch per heavy user would cost more
    shuffle than the partial count aggregate, and the 1% bound on every
    reported user leaves no room for a sketch's tail.
    """
    counts = listens_per_user_of(log)
    best = top_k(counts, [F.desc("songs_listened"), F.asc("user_name")], k)
    return best.select("user_name", F.col("songs_listened").cast("double"))


def approx_daily_listen_quantiles_of(log: DataFrame) -> DataFrame:
    counts = user_daily_listen_counts_of(log).where(F.col("listen_date").isNotNull())
    q = F.percentile_approx("listens", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (counts.groupBy(F.col("listen_date").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"), q.alias("_q"),
        F.max("listens").cast("bigint").alias("max_listens"))
        .select("date", "active_users", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"),
                "max_listens")
        .orderBy("date"))


# ---------------------------------------------------------------- jobs over a tables folder

def _log(spark, tables_dir):
    return tables.listen_log(spark, tables_dir)


def approx_daily_active_users(spark, tables_dir):
    return approx_daily_active_users_of(_log(spark, tables_dir))


def approx_rolling_active_users(spark, tables_dir, days: int = 7):
    return approx_rolling_active_users_of(_log(spark, tables_dir), days)


def approx_total_listeners(spark, tables_dir):
    return approx_total_listeners_of(_log(spark, tables_dir))


def approx_track_listeners(spark, tables_dir):
    return approx_track_listeners_of(_log(spark, tables_dir))


def approx_top_users(spark, tables_dir, k: int = 10):
    return approx_top_users_of(_log(spark, tables_dir), k)


def approx_daily_listen_quantiles(spark, tables_dir):
    return approx_daily_listen_quantiles_of(_log(spark, tables_dir))
