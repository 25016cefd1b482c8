"""Integrity checks that return the offending rows.

Parquet tables enforce no keys, so these checks stand in for the primary,
not-null and foreign keys of the warehouse schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key values held by more than one row, and every key with a NULL part.

    All rows whose key values are equal (NULL equal to NULL) form one group,
    so a NULL key is reported with its row count even when that is 1.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where((F.col(count_col) > 1) | any_null)


def check_not_null(df: DataFrame, required: Sequence[str], keep: Sequence[str],
                   out_col: str = "null_columns") -> DataFrame:
    """Rows with a NULL in any required column, naming those columns in order."""
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.where(any_null).select(*keep, names.alias(out_col))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, compared byte for byte."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
