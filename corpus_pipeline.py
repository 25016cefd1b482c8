"""From raw documents to a training mix, in five stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.benchmark_leaks import without_leaks
from earshot.llm.exact_dedup import drop_duplicates
from earshot.llm.quality_rules import keep_good
from earshot.llm.shingle_join import one_per_group
from earshot.llm.source_mixing import mixed_documents
from earshot.llm.storage import read, stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs, read(spark, tables_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without questions of the benchmark."""
    return without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with how often each is to be read."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage reads what the one before wrote."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
