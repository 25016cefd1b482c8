"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier per bit weighs a text's
letter n-grams and predicts that bit; the language is the one whose codeword
loses least against all predictions. As codewords differ in several bits, a few
wrong bits do no harm, and a text between two codewords is flagged ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import map_batches, read
from .word_hashes import text_chunks

BUCKETS = 1 << 14
UNKNOWN = "und"
SHARPNESS = 4.0
AMBIGUOUS_BELOW = 0.6

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 0x20
_LOWER[:0x41] = 0x20
_LOWER[0x5B:0x61] = 0x20
_LOWER[0x7B:0x80] = 0x20


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; columns are the bits.

    Up to six languages use every way to split them in two. More use the best
    of some random codes: the one whose closest two rows differ most.
    """
    if languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1))]
        return np.array(splits[1:] or splits, dtype=np.int8).T
    rng = np.random.default_rng(3)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = [np.where(rng.random((languages, bits)) < 0.5, -1, 1).astype(np.int8) for _ in range(50)]
    return max(codes, key=lambda c: -int((c.astype(int) @ c.T.astype(int) - 2 * bits * np.eye(languages, dtype=int)).max()))


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each place on; all but letters count as blanks, and blanks follow each text."""
    first = _LOWER[data]
    second, third = np.append(first[1:], np.uint32(0x20)), np.append(first[2:], np.full(2, 0x20, np.uint32))[:len(first)]
    ends = offsets[1:][offsets[1:] > 0]
    second[ends - 1] = third[ends - 1] = 0x20
    third[ends[ends > 1] - 2] = 0x20
    code = (first << np.uint32(16)) | (second << np.uint32(8)) | third
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            buckets = ngram_buckets(data, offsets)
            for row in range(first, end):
                part = buckets[offsets[row - first]:offsets[row - first + 1]]
                total = totals.setdefault(languages[row], np.zeros(BUCKETS, np.int64))
                if len(part) > BUCKETS:
                    total += np.bincount(part, minlength=BUCKETS)
                else:
                    np.add.at(total, part, 1)
    for language, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                          pa.array(total[seen], pa.int64())], ["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the texts of all rows with a language.

    The driver receives one count per language and bucket, whatever the number
    of texts. Each bit's classifier compares how often the two sides' languages
    use an n-gram; every language counts alike.
    """
    counts = (map_batches(labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text")),
                          _count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.ones((0, 1), np.int8)
    sides = [[table[codes[:, bit] == side].mean(axis=0) if (codes[:, bit] == side).any() else np.full(BUCKETS, 1 / BUCKETS)
              for side in (1, -1)] for bit in range(codes.shape[1])] if languages else []
    return LanguageModel(languages, codes, np.array([np.log(a / b) for a, b in sides], dtype=np.float32))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        letters = np.asarray(batch.column("has_letter").to_numpy(zero_copy_only=False), bool)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            lengths = np.diff(offsets)
            known = letters[first:end] & (lengths > 0) & bool(model.languages)
            best, score = np.full(end - first, -1), np.zeros(end - first)
            if known.any():
                buckets, filled = ngram_buckets(data, offsets), np.flatnonzero(lengths)
                sums = np.stack([np.add.reduceat(w[buckets], offsets[filled], dtype=np.float64) for w in model.weights])
                margins = (SHARPNESS * sums / np.sqrt(lengths[filled]))[:, known[filled]]
                losses = np.log1p(np.exp(-np.clip(model.codes[:, :, None] * margins[None], -30, 30))).sum(axis=1)
                likely = np.exp(losses.min(axis=0) - losses)
                best[known] = losses.argmin(axis=0)
                score[known] = likely.max(axis=0) / likely.sum(axis=0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, end - first), pa.array(names[best], pa.string()), pa.array(score),
                pa.array(known & (score < AMBIGUOUS_BELOW))], ["doc_id", "lang_pred", "score", "ambiguous"])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Null texts and texts without a letter are `und` with score 0, and so is
    every text if the model knows no language. Repeated rows are each returned;
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts.withColumn("has_letter", F.col("text").rlike(r"\p{L}")), _predict,
                       "doc_id long, lang_pred string, score double, ambiguous boolean", model=model)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by the CRC-32 of the id's text; their language is never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read(spark, tables_dir, "documents")
    found = predict(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
