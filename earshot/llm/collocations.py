"""Phrases whose words occur together more often than chance, mined from whole collections.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
All phrases up to a number of words are counted through one suffix tree of the
collection, cut off at that depth and never held in one place:

* Every word starts a suffix, the words from it on. A suffix ends early where a
  pair of neighbouring words is too rare for any phrase across it to count.
* Equal suffixes are the leaves of the tree. Leaves are dealt out by their
  first word into groups that fit a memory budget; the leaves of a first word
  that does not fit are dealt out by two words, and so on.
* Each group's subtree is built by itself. The count of a phrase is the total of
  the leaves below its node.

No count is estimated, and memory does not grow with the collection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .storage import map_batches, read, stored
from .word_hashes import as_long, mixed, text_chunks, window_hashes, word_hashes

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2000
LEAVES_PER_GROUP = 250_000
PAIRS_AT_ONCE = 2_000_000
MOST_SLOT_BITS = 28
NO_LANGUAGE = "und"

_WORD, _BLANK, _END = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _END
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 0x20
_PLAIN[_KIND != _WORD] = 0x20


class _Words:
    """The words of some texts: hashes, places in `plain` and which ones continue a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        kind, plain = _KIND[data], _PLAIN[data]
        self.hashes, _ = word_hashes(plain, offsets, lower=False)
        fresh = np.concatenate([[True], kind[:-1] != _WORD])[:len(kind)]
        fresh[offsets[offsets < len(kind)]] = True
        self.starts = np.flatnonzero(fresh & (kind == _WORD))
        gaps = np.concatenate([np.flatnonzero(kind != _WORD), [len(kind)]])
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.ends = np.minimum(gaps[np.searchsorted(gaps, self.starts)], offsets[self.text + 1])
        piece = np.cumsum(kind == _END)[self.starts]
        self.continued = np.zeros(len(self.starts), bool)
        self.continued[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.salt = languages[self.text]
        self.plain = plain.tobytes()

    def pairs(self) -> np.ndarray:
        """A number for each word and its follower, differing by language; the last word has none."""
        return mixed(window_hashes(self.hashes, 2) + self.salt[:-1]) if len(self.starts) else self.hashes


def _language_salts(languages: list[str]) -> np.ndarray:
    known = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
    return np.array([known[x] for x in languages], dtype=np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], _Words]]:
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            yield languages[first:end], _Words(data, offsets, _language_salts(languages[first:end]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *pairs]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(as_long(keys)), pa.array(n, pa.int64())], ["pair", "n"])

    pairs: list[np.ndarray] = []
    for _, words in _chunks(batches):
        pairs.append(words.pairs()[words.continued[:-1]])
        if sum(map(len, pairs)) >= PAIRS_AT_ONCE:
            yield counted(pairs)
            pairs = []
    yield counted(pairs)


def _suffixes(batches: Iterator[pa.RecordBatch], depth: int, slots: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of up to `depth` words with their counts; of more than one word if `slots` limits the pairs."""
    for languages, words in _chunks(batches):
        length = np.ones(len(words.starts), np.int64)
        keys = words.hashes + words.salt
        if slots is not None and len(length):
            slot = words.pairs() >> np.uint64(64 - (8 * len(slots)).bit_length() + 1)
            link = words.continued.copy()
            link[:-1] &= (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            further = link.copy()
            for step in range(1, depth):
                length += further
                further[:-step] &= link[step:]
                further[-step:] = False
            for n in range(2, depth + 1):
                at = np.flatnonzero(length == n)
                keys[at] = window_hashes(words.hashes, n)[at] + words.salt[at] + np.uint64(n)
        begins = np.flatnonzero(length > 1) if slots is not None else np.arange(len(length))
        _, one, n = np.unique(keys[begins], return_index=True, return_counts=True)
        one = begins[one]
        spans = zip(words.starts[one].tolist(), words.ends[one + length[one] - 1].tolist())
        found = pa.array([b" ".join(words.plain[a:b].split()) for a, b in spans], pa.binary())
        yield pa.RecordBatch.from_arrays([
            pa.array(languages, pa.string()).take(pa.array(words.text[one])), found.view(pa.string()),
            pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def _slots_of(pairs: DataFrame) -> np.ndarray:
    """A bit for each slot that one of the pairs falls in: 64 slots a pair, and never more than 32 MB."""
    bits = min(MOST_SLOT_BITS, max(15, (64 * pairs.count()).bit_length()))
    slot = F.shiftrightunsigned("pair", 64 - bits) + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).toPandas()
    slots = np.zeros((1 << bits) // 8, np.uint8)
    for part, bitmap in zip(parts["part"], parts["bitmap"]):
        slots[(part - 1) * len(bitmap):part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return slots


def _with_groups(leaves: DataFrame, most_words: int, budget: int) -> DataFrame:
    """Add `held`, by how many first words a leaf is dealt out, and `part`, the group it goes to."""
    words = F.split("phrase", " ")
    leaves = leaves.withColumn("held", F.lit(1))
    for held in range(1, most_words):
        first = F.array_join(F.slice(words, 1, held), " ")
        large = (leaves.where(F.col("held") == held).groupBy("lang", first.alias("first")).count()
                 .where(F.col("count") > budget).select("lang", "first", F.lit(1).alias("more")))
        large = stored(large, "phrase-prefixes")
        if large.isEmpty():
            break
        leaves = (leaves.withColumn("first", first).join(large, ["lang", "first"], "left")
                  .withColumn("held", F.col("held") + F.coalesce("more", F.lit(0))).drop("first", "more"))
    groups = 2 * leaves.count() // budget + 1
    first = F.array_join(F.slice(words, F.lit(1), F.col("held")), " ")
    return leaves.withColumn("part", F.pmod(F.xxhash64("lang", first), F.lit(groups)))


def _subtree(table: pa.Table, most_words: int, min_count: int) -> pa.Table:
    """The nodes of one group of leaves: phrases of two or more words with their totals.

    A node above the words that a leaf is dealt out by has leaves in other
    groups too; it is returned whatever its total here.
    """
    table = table.combine_chunks()
    phrases = table["phrase"].combine_chunks()
    lists = pc.split_pattern(phrases, " ")
    lengths = pc.list_value_length(lists).to_numpy()
    codes = pc.list_flatten(lists).dictionary_encode().indices.to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    tree = np.full((len(lengths), most_words + 1), -1, np.int64)
    tree[:, 0] = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    tree[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1] = codes
    order = np.lexsort(tree.T[::-1])
    tree, n, held = tree[order], table["n"].to_numpy()[order], table["held"].to_numpy()[order]
    nodes = []
    for depth in range(2, most_words + 1):
        below = np.flatnonzero(tree[:, depth] >= 0)
        if not len(below):
            break
        path = tree[below, :depth + 1]
        starts = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]).any(axis=1)]))
        totals = np.add.reduceat(n[below], starts)
        kept = (totals >= min_count) | (held[below[starts]] > depth)
        first = pa.array(order[below[starts[kept]]])
        names = [" ".join(x.split(" ")[:depth]) for x in phrases.take(first).to_pylist()]
        nodes.append(pa.table({"lang": table["lang"].take(first), "phrase": pa.array(names, pa.string()),
                               "n": pa.array(totals[kept], pa.int64())}))
    empty = table.select(["lang", "phrase", "n"]).slice(0, 0)
    return pa.concat_tables([empty, *nodes]).combine_chunks()


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT,
                  leaves_per_group: int = LEAVES_PER_GROUP) -> tuple[DataFrame, DataFrame]:
    """Count all phrases and words.

    Returns the phrases of one to `most_words` words that occur at least
    `min_count` times (lang, phrase, f), and the number of words of each
    language (lang, n). Languages are counted apart; a null one is `und`.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "lang string, phrase string, n long"
    words = stored(map_batches(texts, _suffixes, schema, depth=1, slots=None)
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("f")), "phrase-words")
    pairs = stored(map_batches(texts, _count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= min_count).select("pair"), "phrase-pairs")
    leaves = stored(map_batches(texts, _suffixes, schema, depth=most_words, slots=_slots_of(pairs))
                    .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-leaves")

    def subtree(table: pa.Table) -> pa.Table:
        return _subtree(table, most_words, min_count)

    nodes = (_with_groups(leaves, most_words, leaves_per_group).groupBy("part").applyInArrow(subtree, schema)
             .groupBy("lang", "phrase").agg(F.sum("n").alias("f")))
    frequent = words.unionByName(nodes).where(F.col("f") >= min_count)
    return stored(frequent, "phrase-counts"), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 inside_percent: int = 100, leaves_per_group: int = LEAVES_PER_GROUP) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs `a` times is cut in two at its weakest place. The score
    there is 1000 * a * n / (l * r), rounded down: how much more often its parts
    (l and r times) meet than they would by chance among n words. Phrases that
    are part of a longer one with at least `inside_percent` of their count are
    left out. Equal scores are ordered by count, then by phrase.

    A-Z are lower-cased. Null and empty texts have no words; a null language
    counts as `und`; repeated rows count as often as they occur; an empty table
    gives an empty result. Numbers are exact, also beyond 64 bits.
    """
    counts, totals = phrase_counts(docs, most_words, min_count, leaves_per_group)
    words = F.split("phrase", " ")
    candidates = counts.withColumn("words", words).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = (candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                              F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                    part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest")))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    a, n, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "n", "l", "r"))
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r)
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")))

    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda start: part(start, k))))
    around = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n",
                    "weakest.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return collocations(read(spark, tables_dir, "documents"))
