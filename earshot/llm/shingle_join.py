"""Near-duplicate documents by a set similarity join with adaptive prefixes.

A document is the set of its word shingles, in one order that all documents
share: common shingles last. If two sets are similar enough, the first few
shingles of both, their prefixes, have one in common; if each prefix is longer
by some shingles, they have correspondingly more in common. Every document
chooses its own prefix length by the estimated cost of its candidates: a longer
prefix meets more documents, but asks for more matches before whole sets are
compared.

Texts that share too few shingles with all others together are set aside before
that, so the join only meets those that may have a near duplicate.

Whole sets are compared in two steps. First each document is compared with one
pivot per shared prefix shingle, which settles large groups of near copies with
a few comparisons per document. Then only pairs are formed whose documents are
not yet in one group. So all links between groups are found, and none is formed
within a group that is already known.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.components import linked_groups
from .lone_texts import texts_that_may_link
from .storage import map_batches, read, stored
from .word_hashes import as_long, list_column, mixed, text_chunks, window_hashes, word_hashes

SHINGLE_WORDS = 4
PERCENT = 85
COMMON_SHARE = 0.00005
MOST_BUCKET_BITS = 24
MOST_MATCHES = 8
COUNTED_AT_ONCE = 1_500_000
# Hashing takes some 50 bytes of memory for each byte of text at once.
TEXT_BYTES_AT_ONCE = 500_000
BROADCAST_IDS = 1_000_000
CROWDED = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within the text, and each text's offsets into them.

    A text with fewer words than `width` has its whole sequence as the only shingle.
    """
    words, at = word_hashes(data, offsets, lower=True)
    lengths = np.diff(at)
    text = np.repeat(np.arange(len(lengths)), lengths)
    shingles = window_hashes(words, width)
    inside = text[:len(shingles)] == text[width - 1:] if len(shingles) else np.empty(0, bool)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    whole = np.array([window_hashes(words[at[i]:at[i + 1]], lengths[i])[0] for i in short], dtype=np.uint64)
    shingles = np.concatenate([shingles[inside], whole + lengths[short].astype(np.uint64)])
    text = np.concatenate([text[:len(inside)][inside], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    first = np.ones(len(text), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[first], np.searchsorted(text[first], np.arange(len(lengths) + 1))


def _buckets(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(shingles) >> np.uint64(64 - bits)).astype(np.uint32)


def _bucket_entries(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The bucket of every shingle of every text, 2**16 neighbouring buckets to a row.

    A row has the steps between its sorted buckets: first all low bytes, then
    the high ones, which are nearly all zero and compress to nothing.
    """
    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        buckets = np.sort(np.concatenate([np.empty(0, np.uint32), *found]))
        parts, starts = np.unique(buckets >> np.uint32(16), return_index=True)
        inside = [np.diff(part, prepend=part[:1] >> 16 << 16).astype("<u2") for part in np.split(buckets, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(
            [part.view(np.uint8).reshape(-1, 2).T.tobytes() for part in inside[:len(parts)]], pa.binary())], ["part", "buckets"])

    found = []
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES_AT_ONCE):
            found.append(_buckets(shingle_sets(data, offsets, width)[0], bits))
            if sum(map(len, found)) >= COUNTED_AT_ONCE:
                yield rows(found)
                found = []
    yield rows(found)


def _bucket_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each part's buckets, as eighths of their binary logarithm. Rows of a part come together."""
    def level(part: int, counts: np.ndarray) -> pa.RecordBatch:
        levels = np.minimum(255, np.rint(8 * np.log2(np.maximum(counts, 1)))).astype(np.uint8)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(levels, 1)], pa.binary())], ["part", "levels"])

    rows = ((part.as_py(), steps) for batch in batches for part, steps in zip(batch.column("part"), batch.column("buckets")))
    for part, found in groupby(rows, key=itemgetter(0)):
        counts = np.zeros(1 << 16, np.int64)
        for _, steps in found:
            low, high = np.frombuffer(steps.as_buffer(), np.uint8).reshape(2, -1).astype(np.int64)
            counts += np.bincount(np.cumsum(low + 256 * high), minlength=1 << 16)
        yield level(part, counts)


def shingle_levels(texts: DataFrame, width: int, text_bytes: int) -> np.ndarray:
    """About how many texts hold a shingle, for each of 2**bits buckets of shingles by hash.

    The table has one byte for each bucket, and more buckets than the texts have
    shingles, up to 2**MOST_BUCKET_BITS however large the collection is. It only
    sets the order of shingles; the result of the join does not depend on it.
    """
    bits = min(MOST_BUCKET_BITS, max(16, text_bytes.bit_length()))
    entries = map_batches(texts.select("text"), _bucket_entries, "part int, buckets binary", width=width, bits=bits)
    levels = np.zeros((1 << bits - 16, 1 << 16), np.uint8)
    for part, found in map_batches(entries.repartition("part").sortWithinPartitions("part"), _bucket_levels, "part int, levels binary").collect():
        levels[part] = np.frombuffer(zlib.decompress(found), np.uint8)
    return levels.ravel()


def common_level(levels: np.ndarray, texts: int, share: float = COMMON_SHARE) -> int:
    """The level from which a shingle counts as common: in `share` of all texts, and well above most buckets."""
    return int(max(8 * np.log2(max(3.0, share * texts)), np.median(levels) + 8))


def prefix(shingles: np.ndarray, percent: int, levels: np.ndarray, common: int) -> tuple[np.ndarray, int, int]:
    """A set's prefix, how many of its shingles a partner's prefix must share, and the number of common shingles.

    The costs of m required matches are the documents met through the prefix
    and the comparisons that follow: each candidate uses up m of those meetings.
    """
    own = levels[_buckets(shingles, len(levels).bit_length() - 1)]
    order = np.lexsort((shingles, own))
    base = len(shingles) - -(-percent * len(shingles) // 100)
    matches = np.arange(1, min(MOST_MATCHES, len(shingles) - base) + 1)
    met = np.cumsum(2.0 ** (own[order[:base + len(matches)]] / 8))[base + matches - 1]
    need = int(matches[np.argmin(met * (1 + len(shingles) / (10 * matches)))])
    return shingles[order[:base + need]], need, int((own >= common).sum())


def _set_ids(shingles: np.ndarray, at: np.ndarray) -> pa.Array:
    """A number for each text that depends on its set of shingles alone."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)))])
    return pa.array(as_long(mixed((sums[at[1:]] - sums[at[:-1]]) ^ np.diff(at).astype(np.uint64))))


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, packed_levels: bytes,
              common: int) -> Iterator[pa.RecordBatch]:
    levels = np.frombuffer(zlib.decompress(packed_levels), np.uint8)
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES_AT_ONCE):
            shingles, at = shingle_sets(data, offsets, width)
            found = [prefix(shingles[a:b], percent, levels, common) if b > a else (shingles[:0], 0, 0)
                     for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, end - first),
                _set_ids(shingles, at),
                pa.array(np.diff(at), pa.int64()),
                pa.array([f[1] for f in found], pa.int32()),
                pa.array([f[2] for f in found], pa.int32()),
                list_column(as_long(np.concatenate([f[0] for f in found])),
                            np.cumsum([0, *[len(f[0]) for f in found]])),
            ], ["doc_id", "set_id", "n", "need", "common", "prefix"])


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES_AT_ONCE):
            shingles, at = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays([_set_ids(shingles, at), list_column(as_long(shingles), at)],
                                             ["set_id", "shingles"])


def _classes(shingles: Column, name: str) -> list[Column]:
    """The shingles' 256 classes by hash, as the bits of four numbers. Different bits stand for different shingles."""
    def bits(part: int) -> Column:
        own = F.filter(shingles, lambda x: F.shiftrightunsigned(x, 6).bitwiseAND(3) == part)
        return F.aggregate(own, F.lit(0).cast("long"), lambda found, x: found.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int"))))
    return [bits(part).alias(f"{name}{part}") for part in range(4)]


def _compared(pairs: DataFrame, members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) with the size of what both sets hold, what each lacks of the other, and whether they are similar.

    Only the texts of sets in a pair are read again.
    """
    pairs = stored(pairs, "shingle-pairs")
    ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    wanted = stored(members.select("set_id", "doc_id").join(ends, "set_id"), "shingle-wanted")
    sets = stored(map_batches(_texts_of(texts, wanted.select("doc_id")), _whole_sets, "set_id long, shingles array<long>", width=width),
                  "shingle-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    similar = 100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both"))
    return stored(pairs.join(left, "a").join(right, "b").withColumn("both", F.size(F.array_intersect("x", "y")))
                  .select("a", "b", "both", *_classes(F.array_except("y", "x"), "a_lacks"),
                          *_classes(F.array_except("x", "y"), "b_lacks"), similar.alias("similar")).distinct(), "shingle-links")


def _could_match(percent: int, a: str, b: str) -> Column:
    return 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")


def _within_reach(percent: int, a: str, b: str) -> Column:
    """Whether both sets hold this shingle early enough to count for the pair.

    Two similar sets of known sizes share a known number of shingles. All but
    `need` of these come after the `need`-th, so that one lies at least as far
    before the end of either set. Later matches decide nothing.
    """
    sizes, need = F.col(f"{a}.n") + F.col(f"{b}.n"), F.least(f"{a}.need", f"{b}.need")
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return percent * sizes <= (100 + percent) * (rest + need - 1)


def _pivots(postings: DataFrame) -> DataFrame:
    """The pivot of each shingle: the set with the fewest rare shingles.

    So of many edited copies of a text, the least edited one is compared with all others.
    """
    return postings.groupBy("shingle").agg(
        F.min(F.struct((F.col("n") - F.col("common")).alias("rare"), "set_id", "n", "need", "place")).alias("p")).select("shingle", "p.*")


def _pairs_with_pivots(postings: DataFrame, percent: int) -> DataFrame:
    """Each set with the pivots of its prefix shingles, if it shares enough of them with one pivot."""
    s, p = postings.alias("s"), _pivots(postings).alias("p")
    return (s.join(p, F.col("s.shingle") == F.col("p.shingle"))
            .where((F.col("s.set_id") != F.col("p.set_id")) & _could_match(percent, "s", "p")
                   & _within_reach(percent, "s", "p"))
            .groupBy(F.least("s.set_id", "p.set_id").alias("a"), F.greatest("s.set_id", "p.set_id").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("s.need", "p.need")).alias("need"))
            .where("shared >= need").select("a", "b"))


def _with_pivot_overlap(postings: DataFrame, compared: DataFrame) -> DataFrame:
    """Compare each set with the pivot of this shingle.

    Adds `inside`, how many shingles they share, `lacks`, the classes of those
    that only the pivot has (both null if the two were not compared), and the
    pivot's size and number of rare shingles.
    """
    known = [compared.select(F.col(one).alias("set_id"), F.col(other).alias("pivot"), "both",
                             *[F.col(f"{one}_lacks{i}").alias(f"lacks{i}") for i in range(4)]) for one, other in ("ab", "ba")]
    known = known[0].unionByName(known[1])
    pivots = _pivots(postings).select("shingle", F.col("set_id").alias("pivot"), F.col("rare").alias("pivot_rare"),
                                      F.col("n").alias("pivot_n"))
    itself = F.col("set_id") == F.col("pivot")
    return postings.join(pivots, "shingle").join(known, ["set_id", "pivot"], "left").select(
        postings["*"], F.when(itself, F.col("n")).otherwise(F.col("both")).alias("inside"),
        *[F.when(itself, 0).otherwise(F.col(f"lacks{i}")).alias(f"lacks{i}") for i in range(4)], "pivot", "pivot_rare", "pivot_n")


def _pairs_to_place(postings: DataFrame, groups: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Sets with pivots that they share too few prefix shingles with, where sets of many groups meet.

    Their exact overlap keeps most of these sets apart from each other.
    """
    crowded = (postings.join(groups, F.col("set_id") == F.col("node"), "left").groupBy("shingle")
               .agg(F.approx_count_distinct(F.coalesce("component", "set_id")).alias("k")).where(F.col("k") > CROWDED).select("shingle"))
    lost = _with_pivot_overlap(postings.join(crowded, "shingle"), compared).where(
        F.col("inside").isNull() & (100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n")))
    return lost.select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct()


def _pairs_between(postings: DataFrame, groups: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose sets are in different groups and share enough prefix shingles.

    For each shingle, the sets outside its largest group meet all others; the
    members of the largest group never meet each other.
    """
    postings = _with_pivot_overlap(postings, compared)
    placed = postings.join(groups, F.col("set_id") == F.col("node"), "left").select(
        postings["*"], F.coalesce("component", "set_id").alias("group"))
    sizes = placed.groupBy("shingle", "group").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("shingle").agg(F.max(F.struct("members", "group")).alias("most"), F.count("*").alias("k"))
               .where("k > 1").select("shingle", F.col("most.group").alias("largest")))
    placed = placed.join(largest, "shingle").withColumn("outside", F.col("group") != F.col("largest"))
    a, b = placed.where("outside").alias("a"), placed.alias("b")
    # Common shingles come last in a prefix: once it has one, it holds all rare ones of the set. If the common ones
    # alone cannot make two such sets similar, they must share rare ones, and need not meet through common ones.
    # Two sets share at most what neither lacks of the pivot, and as many other shingles as either has. This keeps
    # edited copies of a text apart whose edits add up to too much, however many there are.
    sizes = F.col("a.n") + F.col("b.n")
    lacking = sum((F.bit_count(F.col(f"a.lacks{i}").bitwiseOR(F.col(f"b.lacks{i}"))) for i in range(4)), F.lit(0))
    of_pivot = F.least("a.inside", "b.inside", F.col("a.pivot_n") - lacking)
    others, common_others = (F.least(F.col(f"a.{c}") - F.col("a.inside"), F.col(f"b.{c}") - F.col("b.inside")) for c in ("n", "common"))
    # Without a comparison with the pivot, these are null and exclude nothing.
    too_different = F.coalesce((100 + percent) * (of_pivot + others) < percent * sizes, F.lit(False))
    most_common = F.least("a.common", "b.common", of_pivot + common_others + F.col("a.pivot_rare"))
    both_end = F.col("a.ends_common") & F.col("b.ends_common")
    needs_rare = both_end & ((100 + percent) * most_common < percent * sizes)
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group"))
                 & (~F.col("b.outside") | (F.col("a.set_id") < F.col("b.set_id"))) & _could_match(percent, "a", "b")
                 & ~too_different & ~(F.col("a.is_common") & needs_rare) & (both_end | _within_reach(percent, "a", "b")))
    # Which of two sets is outside can differ from shingle to shingle; their matches count together.
    return (met.groupBy(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))
            .agg(F.count("*").alias("shared"), F.count_if(~F.col("a.is_common")).alias("rare"),
                 F.min(F.when(needs_rare | (both_end & ~F.col("a.is_common")), 1)
                       .otherwise(F.least("a.need", "b.need"))).alias("need"),
                 F.min(F.when(both_end, most_common)).alias("most_common"), F.min(sizes).alias("sizes"))
            .withColumn("bound", F.coalesce(F.col("rare") + F.col("most_common"), F.col("sizes") / 2))
            .where(f"shared >= need and 100 * bound >= {percent} * (sizes - bound)").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more.

    Returns doc_id, n_shingles (the size of the document's set) and
    component_id, the smallest doc_id that links lead to. Words are compared
    after lower-casing A-Z. Null and empty texts have no shingles and no links.
    Rows that repeat a doc_id are each returned. Rows without a doc_id get the
    component of documents with the same shingles, else null. An empty table
    gives an empty result. Shingles and sets are compared through 64-bit hashes.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    judged = stored(texts_that_may_link(texts, shingle_sets, width, percent, text_bytes), "shingle-judged")
    may_link = stored(judged.where("may_link").select("doc_id").dropna().distinct(), "shingle-may-link")
    alone = judged.dropna(subset="doc_id").join(may_link, "doc_id", "left_anti").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    texts = stored(_texts_of(texts, may_link).unionByName(texts.where("doc_id IS NULL")), "shingle-texts")
    return _linked_texts(texts, width, percent).unionByName(alone)


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with one of these ids. They stay where they are while the ids fit in memory, and are shuffled beyond that."""
    return texts.join(ids.hint("broadcast" if ids.count() <= BROADCAST_IDS else "merge"), "doc_id")


def _linked_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The result of near_duplicate_groups for texts that may have near duplicates."""
    size = texts.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    levels = shingle_levels(texts, width, size.bytes)
    common = common_level(levels, size.texts)
    # Spark keeps what its tasks are called with in the driver's memory and in each executor's, so the table travels packed.
    packed_levels = zlib.compress(levels, 1)
    del levels
    rows = stored(map_batches(
        texts, _prefixes, "doc_id long, set_id long, n long, need int, common int, prefix array<long>",
        width=width, percent=percent, packed_levels=packed_levels, common=common), "shingle-prefixes")

    entries = rows.where("n > 0").select("set_id", F.posexplode("prefix").alias("place", "shingle"))
    shared = (entries.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
              .where("a <> b").select("shingle"))
    members = stored(rows.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in ("n", "need", "common")],
        F.max(F.size("prefix") > F.col("n") - F.col("common")).alias("ends_common")), "shingle-members")
    postings = stored(entries.join(shared, "shingle").distinct()
                      .join(members.drop("doc_id"), "set_id")
                      .withColumn("is_common", F.col("place") >= F.col("n") - F.col("common")), "shingle-postings")

    compared = _compared(_pairs_with_pivots(postings, percent), members, texts, width, percent)
    near = compared.where("similar").select("a", "b")
    compared = compared.unionByName(_compared(_pairs_to_place(postings, linked_groups(near), compared, percent),
                                              members, texts, width, percent))
    links = compared.where("similar").select("a", "b")
    more = _compared(_pairs_between(postings, linked_groups(links), compared, percent), members, texts, width, percent)
    groups = linked_groups(links.unionByName(more.where("similar").select("a", "b")))

    placed = members.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "group").select("set_id", "component_id")
    return (rows.select("doc_id", "n", "set_id").join(named, "set_id")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the smallest doc_id, with all its columns; rows without a doc_id stay."""
    dropped = near_duplicate_groups(docs, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document: sets of four-word shingles at least 85% alike."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
