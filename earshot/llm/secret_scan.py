"""Credentials in texts, with false alarms removed by a random forest.

Any long run of token characters with a digit is a candidate, and so is every
value assigned to a name with a secret word in it. A forest trained
on labelled findings tells credentials from commit hashes, card and order
numbers, placeholders and the like by the candidate's shape, by how much of it
is made of dictionary words, and by the path and the words around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from .storage import stored

# A value of 4 or more characters after, for example, `db_password = "` or `?token=`. Without quotes it ends before punctuation.
ASSIGNED = (r"(?<=[=:>]\s{0,3}[\"'`]?)(?<=(?i:secret|token|passw|pwd|api.?key|access.?key|auth|credential|private)[\w-]{0,20}"
            r"[\"'`]?\s{0,3}(?:=>|=|:)\s{0,3}[\"'`]?)(?!(?i:bearer|basic)\s)"
            r"(?:(?<=[\"'`])[^\s\"'`]{4,}(?=[\"'`])|[^\s\"'`=:>,;&<(){}\[\]][^\s\"'`,;&<>(){}\[\]]{2,}[^\s\"'`,;&<>(){}\[\].:!?])")
# `=` only pads the end: what stands before `=value` is a name.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+(?:=++(?![A-Za-z0-9+/_-]))?+(?!=)"
CANDIDATE = f"(?:{ASSIGNED}|{TOKEN})"
CONTEXT = 60
TRAINING_ROWS = 20_000
SEED = 5
DICTIONARY = ("example", "sample", "test", "dummy", "placeholder", "changeme", "your", "insert", "here", "secret", "token",
              "password", "version", "release", "image", "file", "page", "article", "index", "user", "order", "name")
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|auth|bearer|credential|private)"
REFERENCE_WORDS = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|revision|uuid|order|invoice|isbn|card|phone|id)\W*$"
FEATURES = ("length", "digits", "upper", "distinct", "transitions", "dictionary", "assigned", "quoted",
            "secret_before", "reference_before", "secret_after", "test_path", "url_before")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with the text around it: doc_id, path, number (from 0), candidate, before and after."""
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", "path", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), text.alias("text"))
            .where(F.size("found") > 0).withColumn("gaps", F.split("text", CANDIDATE)))
    # The candidate before may be the name that this one is assigned to.
    before = lambda i: F.concat(F.when(i > 0, F.get("found", i - 1)).otherwise(""), F.get("gaps", i))
    around = F.transform("found", lambda c, i: F.struct(
        i.alias("number"), c.alias("candidate"), F.right(before(i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(CONTEXT)).alias("after")))
    return rows.select("doc_id", "path", F.inline(around))


def with_features(rows: DataFrame, dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """Add the columns of `FEATURES`."""
    token, length = F.col("candidate"), F.greatest(F.length("candidate"), F.lit(1))
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))

    def share(pattern: str) -> Column:
        return F.regexp_count(token, F.lit(pattern)) / length

    def flag(held: Column) -> Column:
        return F.coalesce(held, F.lit(False)).cast("double")

    kinds = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z0-9])(?=[+/_=-])"
    return rows.withColumns({
        "length": F.length(token).cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(F.lower(token), ""))) / F.least(length, F.lit(36)),
        "transitions": share(kinds),
        "dictionary": 1 - F.length(F.regexp_replace(token, f"(?i)({'|'.join(dictionary)})", "")) / length,
        "assigned": flag(before.rlike(r"(=|:|=>)\s*[\"'`]?$")), "quoted": flag(before.rlike("[\"'`]$")),
        "secret_before": flag(before.rlike(SECRET_WORDS)), "reference_before": flag(before.rlike(REFERENCE_WORDS)),
        "secret_after": flag(after.rlike(SECRET_WORDS)),
        "test_path": flag(F.col("path").rlike("(?i)(test|example|fixture|mock|vendor)")),
        "url_before": flag(before.rlike(r"://\S*$"))})


def scan(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Credentials found in `docs`, which has doc_id, text and optionally path.

    `labelled` holds reviewed findings: candidate, before, after, path and label
    (1 for a credential). At most `TRAINING_ROWS` of them are learned. Without
    findings of both labels nothing can be told apart, and every candidate is
    returned with a null score.

    Returns doc_id, number (of the candidate in its text), length, secret_sha256
    and score. The credential itself is not repeated. Null and empty texts hold
    none; repeated rows are each scanned; an empty table gives an empty result.
    """
    if "path" not in docs.columns:
        docs = docs.withColumn("path", F.lit(None).cast("string"))
    found = with_features(candidates(docs))
    known = stored(with_features(labelled.where("candidate is not null and label in (0, 1)")
                                 .orderBy(F.xxhash64("candidate", "before")).limit(TRAINING_ROWS)), "secret-training")
    if known.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.lit(None).cast("double"))
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=SEED).fit(assembler.transform(known))
        scored = (forest.transform(assembler.transform(found))
                  .withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold))
    return scored.select("doc_id", "number", F.length("candidate").alias("length"),
                         F.sha2("candidate", 256).alias("secret_sha256"), "score")
