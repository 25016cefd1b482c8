"""Per-group selection and trailing windows, built on Spark windows and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[str | Column]


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """Each group's first row by ``order``; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec, n: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most n rows per group by ``order``; ties add no rows."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """Global top-k: Spark merges per-partition top-k lists (TakeOrderedAndProject)."""
    return df.orderBy(*_cols(order)).limit(k)


def trailing_range_max(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                       days: int = 7, out_col: str = "trailing_max") -> DataFrame:
    """Max of value over the row's date and the days - 1 calendar days before it.

    The frame is a range over day numbers, so missing dates add nothing and
    do not count as zero.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-(days - 1), 0))
    return df.withColumn(out_col, F.max(value_col).over(w))
