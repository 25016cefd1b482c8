"""Removal of passages that occur more than once in a collection of texts.

A passage is a repeat when at least `length` consecutive words of it occur
somewhere else, in another document or in the same one. Repeats are found by
seed and extend:

* Seeds are short word sequences picked by winnowing: of all seeds that begin
  within one window, the one with the smallest hash. Two equal windows always
  pick the same seed, so every repeat holds a seed that is seen twice.
* Around each repeated seed, every extension to the full length, some words to
  the left and the rest to the right, is hashed. Extensions seen twice are
  repeats, and overlapping ones join into maximal repeats, which are removed.

No pairs of occurrences are formed: a passage found in a third of all documents
costs one row per occurrence. Texts that occur more than once as a whole are
compared with the others through one representative.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, functions as F

from .storage import map_batches, read, stored
from .word_hashes import as_long, list_column, text_chunks, window_hashes, word_hashes

LENGTH = 35
SEED_WORDS = 8
KEY = ["doc_id", "text_key"]
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def picked_seeds(words: np.ndarray, offsets: np.ndarray, length: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions (in `words`) of the seeds that winnowing picks within texts of at least `length` words."""
    span = length - seed_words + 1
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    seeds = window_hashes(words, seed_words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:len(words) - length + 1] == text[length - 1:])
    first = np.concatenate([sliding_window_view(seeds, span)[at].argmin(axis=1)
                            for at in np.array_split(whole, len(whole) // 20_000 + 1)])
    places = np.unique(whole + first)
    return seeds[places], places


def _describe(batches: Iterator[pa.RecordBatch], length: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    """Per text: its word count, the hash of its words joined by spaces, and its seeds with their positions."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words, at = word_hashes(data, offsets, lower=False)
            seeds, places = picked_seeds(words, at, length, seed_words)
            raw, bounds = data.tobytes(), np.searchsorted(places, at)
            hashes = [hashlib.sha256(b" ".join(raw[a:b].split())) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, end - first),
                batch.column("text_key").slice(first, end - first),
                pa.array(np.diff(at), pa.int64()),
                pa.array([h.hexdigest() for h in hashes]),
                list_column(as_long(seeds), bounds),
                list_column(places - np.repeat(at[:-1], np.diff(bounds)), bounds),
            ], ["doc_id", "text_key", "n_words", "content", "seeds", "places"])


def _extensions(batches: Iterator[pa.RecordBatch], length: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    """Every window of `length` words that holds a repeated seed: content, start and hash."""
    for batch in batches:
        places = batch.column("places")
        seeds_at = np.asarray(places.offsets)
        seeds = np.asarray(places.values)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words, at = word_hashes(data, offsets, lower=False)
            windows = window_hashes(words, length)
            rows = np.repeat(np.arange(end - first), np.diff(seeds_at[first:end + 1]))
            here = seeds[seeds_at[first]:seeds_at[end]]
            low = at[rows] + np.maximum(0, here + seed_words - length)
            high = at[rows] + np.minimum(here, at[rows + 1] - at[rows] - length) + 1
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, low, 1)
            np.add.at(marks, high, -1)
            starts = np.flatnonzero(np.cumsum(marks) > 0)
            row = np.searchsorted(at, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                *[batch.column(k).slice(first, end - first).take(pa.array(row)) for k in KEY],
                pa.array((starts - at[row]).astype(np.int32)),
                pa.array(as_long(windows[starts])),
            ], [*KEY, "start", "window"])


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Remove the words that windows beginning at `starts` cover."""
    for batch in batches:
        removed, texts = [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
            words = text.encode().split()
            marks = np.zeros(len(words) + 1, np.int64)
            at = np.asarray(starts.values)
            np.add.at(marks, at, 1)
            np.add.at(marks, at + length, -1)
            stays = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
            removed.append(len(words) - len(stays))
            texts.append(b" ".join([words[i] for i in stays]).decode())
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(k) for k in KEY], pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            [*KEY, "n_removed", "kept_text"])


def _seen_twice(places: DataFrame, key: str, place: str) -> DataFrame:
    """The keys that occur at two or more different places."""
    return places.groupBy(key).agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select(key)


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS) -> tuple[DataFrame, DataFrame]:
    """Find and remove repeated passages of `length` or more words.

    Returns two tables. The first has a row per document: doc_id, n_words,
    content (SHA-256 of its words joined by single spaces), copies (rows with
    the same words) and keep, the doc_id and text_key of the first of them. The
    second has the documents that keep only part of their text: doc_id and
    text_key (as in keep), n_removed and kept_text. Documents of `length` or more words with copies
    lose all their words, whatever the second table says.

    Words are compared unchanged. Null and empty texts have no words and lose
    none. Rows that repeat a doc_id with one text count as copies. Rows without
    a doc_id are treated like others; in keep and the second table, their
    text_key stands for it. Words are compared through 64-bit hashes. An empty table gives empty results.
    """
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    rows = stored(map_batches(
        texts, _describe, "doc_id long, text_key long, n_words long, content string, seeds array<long>, places array<long>",
        length=length, seed_words=seed_words), "passage-seeds")
    # Joins drop null keys.
    never_null = F.coalesce("doc_id", "text_key")
    named, texts = rows.withColumn("doc_id", never_null), texts.withColumn("doc_id", never_null)
    classes = named.groupBy("content").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY)).alias("keep"))
    documents = rows.select("doc_id", "n_words", "content").join(classes, "content")

    seeds = named.where(F.size("seeds") > 0).select(
        *KEY, "content", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        *KEY, F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"),
        F.xxhash64("content", "s.places").alias("at"))
    hits = (seeds.join(_seen_twice(seeds, "seed", "at"), "seed").groupBy(*KEY)
            .agg(F.sort_array(F.collect_set("place")).alias("places"))
            .join(classes.select("keep.*"), KEY, "left_semi"))
    candidates = stored(texts.join(hits, KEY), "passage-texts")

    windows = map_batches(candidates, _extensions, "doc_id long, text_key long, start int, window long",
                          length=length, seed_words=seed_words)
    windows = windows.withColumn("at", F.xxhash64(*KEY, "start"))
    repeats = (windows.join(_seen_twice(windows, "window", "at"), "window")
               .groupBy(*KEY).agg(F.collect_set("start").alias("starts")))
    parts = map_batches(candidates.select(*KEY, "text").join(repeats, KEY), _without,
                        "doc_id long, text_key long, n_removed long, kept_text string", length=length)
    return documents, parts.dropDuplicates(KEY)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once all passages of 35 or more words that occur elsewhere are removed."""
    documents, parts = remove_repeats(read(spark, tables_dir, "documents"))
    parts = parts.select(F.struct(*KEY).alias("part"), "n_removed", F.sha2("kept_text", 256).alias("part_sha256"))
    gone = (F.col("copies") > 1) & (F.col("n_words") >= LENGTH)
    return documents.join(parts, F.col("keep") == F.col("part"), "left").select(
        "doc_id", "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.lit(EMPTY_SHA256)).otherwise(F.coalesce("part_sha256", "content")).alias("kept_sha256"))
