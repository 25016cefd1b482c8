"""Hard negatives: vectors of another label that lie almost as near to an anchor as its positives.

Vectors are read by dimension, not one by one. For each anchor, its largest
components come first, as they decide most of an inner product. After every few
dimensions, the least and the most that the remaining ones can add bound each
score. Vectors whose bounds rule them out are dropped; the few that stay are
read to the end, so every score returned is exact.

All vectors are scanned in place by blocks; only each block's best vectors for
an anchor are shuffled. Anchors are taken in groups of a fixed size, so what a
task holds does not grow with the collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import map_batches, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
ANCHORS_AT_ONCE = 20_000
ROWS_PER_TASK = 65_536
DIMENSIONS_PER_STEP = 8
#: Larger components could make sums inexact.
LARGEST = 1 << 20


def _scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, alive: np.ndarray,
          possible) -> tuple[np.ndarray, np.ndarray]:
    """The places among `alive` that `possible` (from bounds of scores to a mask) never rules out, and their scores."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.stack([weights * low[order], weights * high[order]])
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(axis=0), ends.max(axis=0)))
    score = np.zeros(len(alive))
    for at in range(0, len(order), DIMENSIONS_PER_STEP):
        step = order[at:at + DIMENSIONS_PER_STEP]
        some = columns[step] if len(alive) == columns.shape[1] else columns[step[:, None], alive]
        score += anchor[step] @ some
        after = min(at + DIMENSIONS_PER_STEP, len(order))
        kept = possible(score + least[after], score + most[after])
        if not kept.all():
            alive, score = alive[kept], score[kept]
        if not len(alive):
            break
    return alive, score


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _kth(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All vectors of a task, a block of rows at a time: ids, labels and a row of numbers per dimension."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = np.diff(np.asarray(vectors.offsets))
        columns = np.zeros((lengths.max(initial=0), len(lengths)))
        rows = np.repeat(np.arange(len(lengths)), lengths)
        columns[np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths), rows] = vectors.flatten().to_numpy()
        if len(lengths):
            yield batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), columns


def _fitted(anchor: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(anchor[:dimensions], (0, max(0, dimensions - len(anchor)))).astype(float)


def _rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = ["anchor_id", "positive_id", "vec_id", "score"]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0), *[f[i] for f in found]]).astype(np.int64))
                                       for i in range(len(columns))], columns)


def _nearest(batches: Iterator[pa.RecordBatch], anchors: list, k: int) -> Iterator[pa.RecordBatch]:
    """Each block's k best vectors with an anchor's own label; positive_id stays 0."""
    for ids, labels, columns in _blocks(batches):
        low, high = columns.min(axis=1), columns.max(axis=1)
        by_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        found = []
        for anchor_id, label, vector in anchors:
            same = by_label.get(label, np.empty(0, np.int64))
            same = same[ids[same] != anchor_id]
            at, score = _scan(columns, low, high, _fitted(vector, len(columns)), same, lambda lo, hi: hi >= _kth(lo, k))
            best = _best(ids[at], score, k)
            found.append((np.full(len(best), anchor_id), np.zeros(len(best)), ids[at[best]], score[best]))
        yield _rows(found)


def _inside(batches: Iterator[pa.RecordBatch], anchors: list, positives: dict, k: int,
            window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Each block's k best vectors of other labels in the window of each of an anchor's positives."""
    for ids, labels, columns in _blocks(batches):
        low, high = columns.min(axis=1), columns.max(axis=1)
        others = {label: np.flatnonzero(labels != label) for label in {a[1] for a in anchors}}
        found = []
        for anchor_id, label, vector in anchors:
            ranges = [(positive, -(-window[0] * score // 100), window[1] * score // 100)
                      for positive, score in positives.get(anchor_id, [])]

            def possible(lo, hi):
                kept = np.zeros(len(lo), bool)
                for _, bottom, top in ranges:
                    sure = lo[(lo >= bottom) & (hi <= top)]
                    kept |= (hi >= max(bottom, _kth(sure, k))) & (lo <= top)
                return kept

            at, score = _scan(columns, low, high, _fitted(vector, len(columns)), others[label], possible)
            for positive, bottom, top in ranges:
                fits = np.flatnonzero((score >= bottom) & (score <= top))
                best = fits[_best(ids[at[fits]], score[fits], k)]
                found.append((np.full(len(best), anchor_id), np.full(len(best), positive), ids[at[best]], score[best]))
        yield _rows(found)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the vector in whole numbers, without the rows that cannot be compared."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = vectors.where("vec_id is not null and label is not null").where(F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), numbers.alias("vector"))
    return whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Mine negatives for the anchors among `vectors` (vec_id, label, embedding).

    `is_anchor` is a condition on vec_id or label. Components count as whole
    numbers, `SCALE` times their value rounded down, and scores are inner
    products; equal scores are ordered by vec_id. An anchor's positives are the
    `positives` best other vectors of its label. For each of them, the best
    `negatives` vectors of other labels are returned whose score lies within
    `window`, in percent of the positive's score, both ends included: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. So a
    positive with a score below 0 has none.

    Rows without an id, label or vector take no part, nor do those with a
    component that is null, not finite, or `LARGEST` / `SCALE` or more. Of rows
    that repeat a vec_id, the greatest (label, vector) counts. A shorter vector
    counts as if it ended in zeros. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors), "vectors")
    tasks = max(spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    rows = stored(rows.repartition(tasks), "vector-blocks")
    wanted = rows.where(is_anchor)
    groups = wanted.count() // anchors_at_once + 1
    schema = "anchor_id long, positive_id long, vec_id long, score long"
    results = []
    for group in range(groups):
        # A hash deals the anchors out, so a group has about anchors_at_once of them, however many there are.
        anchors = [(r.vec_id, r.label, np.array(r.vector, np.int32)) for r in
                   wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toLocalIterator()]
        near = _first(map_batches(rows, _nearest, schema, anchors=anchors, k=positives), ["anchor_id"], positives)
        near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                      "positives")
        known: dict[int, list] = {}
        for r in near.toLocalIterator():
            known.setdefault(r.anchor_id, []).append((r.positive_id, r.positive_score))
        found = map_batches(rows, _inside, schema, anchors=anchors, positives=known, k=negatives, window=window)
        results.append(stored(
            _first(found, ["anchor_id", "positive_id"], negatives).join(near, ["anchor_id", "positive_id"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score")), "hard-negatives"))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result
