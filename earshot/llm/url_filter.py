"""Allowing and blocking URLs by rules, and by a model where no rule fits.

The model is a set of gradient-boosted trees over lexical features of the URL
alone: lengths, path depth, digits, character entropy, parameters, and how
often labelled URLs with the same host suffix were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import UPPER_AZ, read, stored

ALLOW, BLOCK = "allow", "block"
RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK))
SITE_TERMS = ("casino", "bets", "pills", "adult", "spam", "ads")
TRAINING_ROWS = 20_000
SUFFIX_LEVELS = (1, 2, 3)
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-._/"
LEXICAL = ("url_length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "parameters", "entropy")
SEED = 11


def host_of(url: Column) -> Column:
    """The part between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER_AZ, UPPER_AZ.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is no ://."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule is a host and the start of a path. It also holds for subdomains.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), -r[0].index("/"))):
        name, _, start = rule.partition("/")
        held = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits.append(F.when(held, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def label_by_terms(urls: DataFrame, terms: Sequence[str] = SITE_TERMS) -> DataFrame:
    """URLs labelled 1 (to block) if a part of the host name is one of the terms, else 0."""
    named = host_of(F.col("url")).rlike(rf"(^|[.-])({'|'.join(terms)})([.-]|$)")
    return urls.where("url is not null").select("url", named.cast("int").alias("label"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add host, path, the columns of `LEXICAL` and suffix_1 to suffix_3, the last labels of the host."""
    url = F.lower(F.coalesce("url", F.lit("")))
    length = F.greatest(F.length(url), F.lit(1))
    entropy = F.lit(0.0)
    for character in CHARACTERS:
        share = (F.length(url) - F.length(F.replace(url, F.lit(character), F.lit("")))) / length
        entropy = entropy - F.when(share > 0, share * F.log2(share)).otherwise(F.lit(0.0))
    labels = F.split("host", r"\.")
    return (urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumns({
                "url_length": F.length(url), "host_length": F.length("host"), "host_labels": F.size(labels),
                "hyphens": F.regexp_count("host", F.lit("-")), "depth": F.regexp_count("path", F.lit("/[^/]")),
                "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
                "parameters": F.regexp_count(url, F.lit("[?&][^?&#]+")), "entropy": entropy,
                **{f"suffix_{k}": F.substring_index("host", ".", -k) for k in SUFFIX_LEVELS}}))


def fit(labelled: DataFrame, limit: int = TRAINING_ROWS) -> tuple[PipelineModel, DataFrame] | None:
    """Trees and suffix counts learned from at most `limit` labelled URLs; None if their labels do not differ."""
    rows = stored(with_features(labelled.where("url is not null and label in (0, 1)").distinct()
                                .orderBy(F.xxhash64("url")).limit(limit)), "url-training")
    if rows.select("label").distinct().count() < 2:
        return None
    counts = stored(rows.select("label", F.explode(F.array_distinct(F.array(*[F.struct(
        F.lit(k).alias("level"), F.col(f"suffix_{k}").alias("suffix")) for k in SUFFIX_LEVELS]))).alias("s"))
        .groupBy("s.level", "s.suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).coalesce(1), "url-suffixes")
    # A URL's own label must not speak for it through its suffixes.
    known = with_suffix_shares(rows, counts, own=F.col("label"))
    columns = [*LEXICAL, *[f"blocked_{k}" for k in SUFFIX_LEVELS]]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, seed=SEED).fit(assembler.transform(known))
    return PipelineModel([assembler, trees]), counts


def with_suffix_shares(rows: DataFrame, counts: DataFrame, own: Column | None = None) -> DataFrame:
    """Add blocked_1 to blocked_3: the share of labelled URLs with that suffix that were blocked, drawn to a half if few."""
    for k in SUFFIX_LEVELS:
        level = counts.where(F.col("level") == k).select(F.col("suffix").alias(f"suffix_{k}"), "n", "blocked")
        seen, blocked = F.coalesce("n", F.lit(0)), F.coalesce("blocked", F.lit(0))
        if own is not None:
            seen, blocked = seen - 1, blocked - own
        rows = (rows.join(F.broadcast(level), f"suffix_{k}", "left")
                .withColumn(f"blocked_{k}", (blocked + 1) / (seen + 2)).drop("n", "blocked"))
    return rows


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for every page's URL.

    Returns page_id, host, path, rule (the longest that fits, or null), verdict
    and score (the model's probability that the URL is to be blocked). Where no
    rule fits, URLs with a score of 0.5 or more are blocked. A null URL or one
    without :// has an empty host and path. Without labelled URLs of both kinds
    the score is null and URLs without a rule are allowed. Repeated rows are
    each judged; an empty table gives an empty result.

    `labelled` has url and label (1 to block). At most `TRAINING_ROWS` of them are
    learned, so the suffix counts, three rows for each at most, can be broadcast.
    """
    rows = with_features(pages.select("page_id", "url"))
    model = fit(labelled)
    if model is None:
        scored = rows.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model[0].transform(with_suffix_shares(rows, model[1])).withColumn(
            "score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return (scored.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL: by rules, else by trees trained on URLs labelled by terms in the host name."""
    pages = read(spark, tables_dir, "pages")
    return judge(pages, label_by_terms(pages))
