"""Which texts share enough of their shingles with any others to be similar to one of them.

Two similar sets have most of their shingles in common, so each of these
shingles is held by two texts at least. Most texts of a collection fail that
simple test, whatever the collection's size, and need no comparison.

Every shingle goes to the task that has its part of all hashes, packed with the
others of many texts. Back come only the texts whose shingles were seen again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .storage import map_batches
from .word_hashes import mixed, text_chunks

# Sorting takes some 100 bytes of memory for each shingle at once.
SENT_AT_ONCE = 400_000
TEXT_BYTES_AT_ONCE = 500_000
MOST_PARTS_BITS = 13
# The number of a text within its chunk has 20 bits; the last number stands for no text.
OWNER_BITS = 20
NOBODY = (1 << OWNER_BITS) - 1
_ROW = "part int, chunk long, x binary, y binary, doc_ids array<long>"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, first all low bytes: the high ones are nearly all zero and compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(found: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(found.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      ["part", "chunk", "x", "y", "doc_ids"])


def _sent(batches: Iterator[pa.RecordBatch], sets: Callable, width: int, part_bits: int, value_bits: int) -> Iterator[pa.RecordBatch]:
    """For each chunk of texts and part of the hashes: the steps between its sorted hashes, and the text of each.

    A hash that several texts of the chunk hold is sent once, for nobody, and
    counted here. Row -1 of a chunk has its doc_ids, set sizes and these counts.
    """
    def chunk_rows(chunk: int, doc_ids: list, sizes: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
        keys = mixed(shingles) >> np.uint64(64 - part_bits - value_bits)
        owners = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        entries = np.sort(keys << np.uint64(OWNER_BITS) | owners)
        keys, owners = (entries >> np.uint64(OWNER_BITS)).astype(np.int64), (entries & np.uint64(NOBODY)).astype(np.int64)
        first, last = np.ones(len(keys), bool), np.ones(len(keys), bool)
        first[1:] = last[:-1] = keys[1:] != keys[:-1]
        alone = first & last
        counts = np.bincount(owners[~alone], minlength=len(sizes))
        keys, owners = keys[first], np.where(alone, owners, NOBODY)[first]
        parts, starts = np.unique(keys >> value_bits, return_index=True)
        values = keys & ((1 << value_bits) - 1)
        found = [(int(part), chunk, _packed(np.diff(v, prepend=0)), _packed(o), None)
                 for part, v, o in zip(parts, np.split(values, starts[1:]), np.split(owners, starts[1:]))]
        return _rows([*found, (-1, chunk, _packed(sizes), _packed(counts), doc_ids)])

    def waiting() -> pa.RecordBatch:
        return chunk_rows(chunk, [x for ids, _, _ in found for x in ids], *(np.concatenate([f[i] for f in found]) for i in (1, 2)))

    chunk, found = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES_AT_ONCE):
            shingles, at = sets(data, offsets, width)
            # Texts without words come in any number; a chunk takes so many rows at most.
            for a in range(0, end - first, NOBODY // 2):
                b = min(a + NOBODY // 2, end - first)
                found.append((batch.column("doc_id").slice(first + a, b - a).to_pylist(), np.diff(at[a:b + 1]), shingles[at[a]:at[b]]))
                if sum(len(f[2]) for f in found) >= SENT_AT_ONCE or sum(len(f[0]) for f in found) >= NOBODY // 2:
                    yield waiting()
                    chunk, found = chunk + 1, []
    if found:
        yield waiting()


def _seen_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, its texts with a hash that other chunks have too, once for each such hash. Rows of a part come together."""
    rows = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("chunk").to_pylist(),
                                                    batch.column("x"), batch.column("y"), batch.column("doc_ids")))
    for part, found in groupby(rows, key=itemgetter(0)):
        if part < 0:
            for _, chunk, sizes, counts, doc_ids in found:
                yield _rows([(part, chunk, sizes.as_py(), counts.as_py(), doc_ids.as_py())])
            continue
        found = [(chunk, np.cumsum(_unpacked(steps)), _unpacked(owners)) for _, chunk, steps, owners, _ in found]
        values = np.sort(np.concatenate([f[1] for f in found]))
        twice = np.append(values[1:][values[1:] == values[:-1]], -1)
        again = [(chunk, owners[(twice[np.searchsorted(twice[:-1], own)] == own) & (owners != NOBODY)]) for chunk, own, owners in found]
        if again := [(part, chunk, _packed(np.sort(owners)), b"", None) for chunk, owners in again if len(owners)]:
            yield _rows(again)


def _judged(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, and whether enough of them are held by others. Rows of a chunk come together, -1 first."""
    rows = (row for batch in batches for row in zip(batch.column("chunk").to_pylist(), batch.column("x"), batch.column("y"),
                                                    batch.column("doc_ids")))
    for _, found in groupby(rows, key=itemgetter(0)):
        _, sizes, counts, doc_ids = next(found)
        sizes, counts = _unpacked(sizes), _unpacked(counts)
        for _, owners, _, _ in found:
            counts += np.bincount(_unpacked(owners), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(sizes), pa.array((sizes > 0) & (100 * counts >= percent * sizes))],
                                         ["doc_id", "n", "may_link"])


def texts_that_may_link(texts: DataFrame, sets: Callable, width: int, percent: int, text_bytes: int) -> DataFrame:
    """Every row's doc_id, `n`, the size of its set of shingles, and `may_link`.

    Where `may_link` is false, no other text has a Jaccard similarity of
    `percent` with this one. `sets` makes the sets of many texts at once. Hashes
    are cut to a length at which few are equal by chance; those that are can
    only let a text pass.
    """
    part_bits = min(MOST_PARTS_BITS, (text_bytes >> 22).bit_length())
    value_bits = min(31, 44 - part_bits, max(20, (text_bytes >> part_bits).bit_length() + 3))
    sent = map_batches(texts, _sent, _ROW, sets=sets, width=width, part_bits=part_bits, value_bits=value_bits)
    again = map_batches(sent.repartition("part", F.when(F.col("part") < 0, F.col("chunk"))).sortWithinPartitions("part"), _seen_again, _ROW)
    return map_batches(again.repartition("chunk").sortWithinPartitions("chunk", "part"), _judged, "doc_id long, n long, may_link boolean",
                       percent=percent)
