"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is expected in the mix
target / source size times: the whole part of that number is certain, and the
rest is the part of the source's words to be sampled. Longer documents, which
hold more connected text, have a higher inclusion probability than shorter ones
of their source. Pareto order sampling draws the sample: documents are ranked by
random odds divided by inclusion odds, and the first ones of each source are
taken until its target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from .storage import WORD, read, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
LONG_WORDS = 300
RANK_BITS = 48
BIN_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source its size and target in words: `source`, `source_size`, `target`.

    Sources in code point order, null last, take the weights in turn. The
    targets share the sum of all sizes by weight; a target stops at
    `max_repeats` times its source's size, and what is left over is shared
    again by weight among the other sources.

    With t = target / weight the same for all sources below their limit, the
    sources that reach it are those with the smallest limit / weight. So one
    ordered pass over the (few) sources settles all targets.
    """
    order = W.orderBy(F.col("source").isNull(), F.col("source"))
    choices = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(choices, (F.row_number().over(order) - 1) % len(weights) + 1))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("level", F.col("limit") / F.col("weight")))
    ranked = W.orderBy("level", F.col("source").isNull(), "source")
    before = ranked.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    levels = (sources
              .withColumn("left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("share", F.col("left") / F.col("weight_left"))
              .withColumn("open", F.col("share") < F.col("level"))
              .withColumn("water", F.min(F.when(F.col("open"), F.struct("level", "share"))).over(everything)["share"]))
    target = F.least(F.col("limit"), F.coalesce(F.col("water"), F.col("level")) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _length_shares(sizes: DataFrame) -> DataFrame:
    """Add `longer`, from -1 to 1: how far a document's length, as size / (size + LONG_WORDS), is above its source's mean.

    The mean weighs documents by their words, so the words of a source times `longer` add up to nothing.
    """
    length = F.floor(F.lit(1000) * F.col("size") / (F.col("size") + LONG_WORDS))  # whole numbers: sums agree in any order
    mean = F.sum(length * F.col("size")) / F.greatest(F.sum("size"), F.lit(1))
    means = stored(sizes.groupBy(F.col("source").alias("of")).agg(mean.alias("mean")).coalesce(1), "mix-lengths")
    return (sizes.join(means, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("longer", F.coalesce((length - F.col("mean")) / 1000, F.lit(0.0))).drop("of", "mean"))


def _ranked(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each document with its certain copies and its place in the Pareto order of its source.

    `rank` orders documents by u / (1 - u) over p / (1 - p), where u is a random
    number fixed by seed and doc_id, and p the inclusion probability. With f the
    part of the source's words to be sampled, p is f + f * (1 - f) * longer:
    always between 0 and 1, and the expected words are those wanted.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - RANK_BITS)
    u = (bits.cast("double") + 0.5) / F.lit(float(2 ** RANK_BITS))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = (u * (1 - F.col("p"))) / (u * (1 - F.col("p")) + (1 - u) * F.col("p"))
    return (_length_shares(sizes).join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(expected)).withColumn("part", expected - F.col("whole"))
            .withColumn("p", F.col("part") + F.col("part") * (1 - F.col("part")) * F.col("longer"))
            .withColumn("rank", F.least(F.floor(place * 2.0 ** RANK_BITS), F.lit(2 ** RANK_BITS - 1))))


def _last_ranks(ranked: DataFrame) -> DataFrame:
    """Per source the rank below which documents are sampled: `of`, `below`.

    The words up to a rank are summed over coarse bins of ranks, then over finer
    bins inside the one where the sum reaches what the source still needs. So
    no source is ever ordered in one task. The last bin, which holds a single
    document save for rare ties, is taken if that brings the sum nearer.
    """
    rows = ranked.where((F.col("part") > 0) & (F.col("size") > 0))
    at = rows.groupBy("source").agg(
        F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted")).select(
        F.col("source").alias("of"), "wanted", F.lit(0).cast("long").alias("within"))
    for shift in range(RANK_BITS - BIN_BITS, -1, -BIN_BITS):
        here = F.shiftright("rank", shift)
        words = (rows.join(at, F.col("source").eqNullSafe(F.col("of"))
                           & (F.shiftright("rank", shift + BIN_BITS) == F.col("within")))
                 .groupBy("of", "wanted", here.alias("bin")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(W.partitionBy("of").orderBy("bin"))
        reached = F.min(F.when(F.col("upto") >= F.col("wanted"), F.struct("bin", "words", "upto")))
        last = F.max(F.struct("bin", "words", "upto"))
        at = stored(words.withColumn("upto", upto).groupBy("of", "wanted")
                    .agg(F.coalesce(reached, last).alias("m"))
                    .select("of", (F.col("wanted") - F.col("m.upto") + F.col("m.words")).alias("wanted"),
                            F.col("m.bin").alias("within"), "m.words"), "mix-bins")
    return at.select("of", (F.col("within") + (F.col("words") < 2 * F.col("wanted")).cast("long")).alias("below"))


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
           seed: int = 20) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target, copies and taken
    (words times copies). A null text has no words. Empty documents are never
    sampled; they get their source's certain copies. Rows of one source that
    repeat a doc_id rank alike. Documents without a source form a source of
    their own. The result depends on the documents and `seed` alone. An empty
    table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats).coalesce(1), "mix-targets")
    ranked = _ranked(sizes, targets, seed)
    taken = F.col("whole") + F.coalesce(
        ((F.col("part") > 0) & (F.col("size") > 0) & (F.col("rank") < F.col("below"))).cast("long"), F.lit(0))
    return (ranked.join(_last_ranks(ranked), F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("copies", taken)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                    seed: int = 20) -> DataFrame:
    """The documents of the mix with their columns and `copies`, how often each is to be read."""
    plan = copies(docs, weights, max_repeats, seed).where("copies > 0")
    counts = plan.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(counts, F.col("doc_id") == F.col("_id")).drop("_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document for a mix in which sources weigh 5, 2 and 1 in turn."""
    return copies(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
