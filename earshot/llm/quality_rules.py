"""Text quality scores from a sparse ensemble of readable rules.

Boosted trees over text statistics propose rules: every path from a root to a
node is a conjunction of comparisons. A logistic regression with an L1 penalty
keeps the few rules that matter, and the kept rules become one Spark column
expression, so scoring is a plain projection over the documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import WORD, read, stored

TRAINING_ROWS = 20_000
SEED = 7

_LINE = re.compile(r"^\s*(?:If|Else) \(feature (\d+) (<=|>) ([-+0-9.eE]+)\)$")

STATISTICS = ("log_words", "mean_word", "letters", "upper", "digits", "symbols", "marks",
              "distinct_words", "top_word", "distinct_lines", "mean_line")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the intercept plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(_all(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _all(conditions: tuple[Condition, ...]) -> Column:
    held = conditions[0].column()
    for condition in conditions[1:]:
        held = held & condition.column()
    return held


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of `STATISTICS`, computed over the whole text; all are 0 for a null or empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    split = docs.withColumn("_words", words).withColumn("_lines", lines)
    n_words, n_lines = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.size("_lines"), F.lit(1))
    distinct = F.size(F.array_distinct("_words"))
    return split.withColumns({
        "log_words": F.log1p(F.size("_words")),
        "mean_word": F.length(text) / n_words,
        "letters": share(r"\p{L}+"),
        "upper": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "symbols": share(r"[^\p{L}\p{Nd}\s.,;:'\"()?!-]+"),
        "marks": share(r"[.,;:'\"()?!-]+"),
        "distinct_words": distinct / n_words,
        "top_word": n_words / F.greatest(distinct, F.lit(1)),
        "distinct_lines": F.size(F.array_distinct("_lines")) / n_lines,
        "mean_line": F.log1p(F.length(text) / n_lines),
    }).drop("_words", "_lines")


def tree_rules(debug_string: str, names: tuple[str, ...]) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node below it, as a conjunction, from Spark's text form of trees."""
    rules, path = [], []
    for line in debug_string.splitlines():
        found = _LINE.match(line)
        if line.lstrip().startswith("Tree "):
            path = []
        elif found:
            depth = len(line) - len(line.lstrip())
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, Condition(names[int(found[1])], found[2] == ">", float(found[3]))))
            rules.append(tuple(c for _, c in path))
    return list(dict.fromkeys(rules))


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 0.002) -> RuleModel:
    """Fit a rule model on rows that hold `STATISTICS` and a 0/1 label.

    With no rows, or labels of one kind only, the model has no rules and scores
    every document by the (smoothed) share of label 1.
    """
    counts = labelled.agg(F.count(label).alias("n"), F.sum(label).alias("ones")).first()
    n, ones = counts["n"], counts["ones"] or 0
    if ones in (0, n):
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = GBTClassifier(labelCol=label, maxIter=trees, maxDepth=depth, seed=SEED).fit(features)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    held = labelled.select(F.col(label).cast("double").alias("label"),
                           *[_all(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    matrix = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        matrix.select("label", "features"))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept),
                     tuple((float(w), rule) for w, rule in zip(weights, rules) if w != 0))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by the CRC-32 of the id's text; their labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(rows: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Labelled rows that are not held out, at most `limit`: those whose id has the smallest hash."""
    marks = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("double").alias("label")))
    return (rows.join(marks, F.col("doc_id") == F.col("_id")).drop("_id")
            .orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(limit))


def score_documents(docs: DataFrame, labels: DataFrame, training_limit: int = TRAINING_ROWS) -> DataFrame:
    """Quality score of every document, learned from 0/1 `labels.quality`.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). Only
    the text enters a score. The model is fitted on at most `training_limit`
    labelled documents. Null and empty texts are scored as texts without words.
    Without usable labels all documents get the same score. Repeated rows are
    scored alike; an empty table gives an empty result.
    """
    rows = stored(with_statistics(docs.select("doc_id", "text")).select("doc_id", *STATISTICS), "quality-statistics")
    sample = training_rows(rows, labels, training_limit).persist()
    model = fit_rules(sample)
    sample.unpersist()
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with all their columns; rows without a doc_id stay."""
    rejected = score_documents(docs, labels).where("predicted = 0").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from rules over its text's statistics."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
