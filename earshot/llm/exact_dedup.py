"""Exact deduplication of texts, safe for texts that make up a large share of all rows.

Equal texts are combined in three steps, each of which compares whole texts:
within every input task, then among tasks that share a salt, and last among the
salts' winners. However often one text occurs, a task receives at most one row
for it from each task of the step before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import UPPER_AZ, read

SALTS = 32


def normalised(text: Column) -> Column:
    """The text in which A-Z are lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER_AZ, UPPER_AZ.lower())


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: `digest`, `keep_id` (the largest doc_id), `group_size`.

    `digest` is the SHA-256 of the text; `check` and `length` tell apart texts
    that would share it.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    tagged = texts.select(
        "doc_id", "content", F.unhex(F.sha2("content", 256)).alias("digest"),
        (F.spark_partition_id() % salts).alias("salt"))
    salted = tagged.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (salted.groupBy("digest", "content")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .select("digest", F.xxhash64("content").alias("check"), F.length("content").alias("length"),
                    "keep_id", "group_size"))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the group of its text.

    Returns doc_id, keep_id (the document of the group that stays: the largest
    doc_id), group_size, kept and text_sha256 (of the normalised text in UTF-8).
    Texts are equal when identical after lower-casing A-Z. Null and empty texts
    form one group. Repeated rows of one doc_id each count in group_size and
    are each returned. An empty table gives an empty result; columns besides
    doc_id and text are not read.
    """
    content = normalised(F.col("text"))
    rows = docs.select("doc_id", F.unhex(F.sha2(content, 256)).alias("digest"),
                       F.xxhash64(content).alias("check"), F.length(content).alias("length"))
    return rows.join(duplicate_groups(docs), ["digest", "check", "length"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose text no document with a larger doc_id repeats, with all their columns.

    Rows without a doc_id cannot be told apart and stay as they are.
    """
    dropped = mark_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which document of each group stays."""
    return mark_duplicates(read(spark, tables_dir, "documents"))
