"""What the near-duplicate join sends around does not exceed what its texts need."""

import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa

from earshot.llm import lone_texts, shingle_join


def test_few_texts_need_a_small_table_of_counts(spark):
    texts = spark.createDataFrame([("a b c d e",), ("a b c d f",), ("",)], "text STRING")
    levels = shingle_join.shingle_levels(texts, 4, 18)
    assert len(levels) == 1 << 16 and sorted(levels[levels > 0]) == [8]


def test_a_batch_of_texts_is_hashed_in_little_memory():
    rng = random.Random(2)
    # Made-up texts of 4 MB in all.
    texts = [" ".join(f"{rng.randrange(10 ** 6):06d}" for _ in range(600)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    sets = sum(found.num_rows for found in shingle_join._whole_sets(iter([batch]), 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sets == 1000 and peak < 50_000_000


def test_only_texts_that_share_most_shingles_with_others_are_compared(spark):
    rng = random.Random(3)
    # Made-up texts: most share one passage and nothing else, some are edited copies, one is put together from two others.
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [passage + " " + " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(60)) for _ in range(200)]
    texts += [text + " more" for text in texts[:9]] + [texts[20][-300:] + " " + texts[21][-300:], "", " ", "one two", None]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (text or "").split()) else set() for text in texts]
    held = Counter(shingle for found in sets for shingle in found)
    expected = {i: (len(s), bool(s) and 100 * sum(held[x] > 1 for x in s) >= 85 * len(s)) for i, s in enumerate(sets)}
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    for size in (1 << 17, 1 << 24):
        judged = lone_texts.texts_that_may_link(docs, shingle_join.shingle_sets, 4, 85, size)
        assert {r.doc_id: (r.n, r.may_link) for r in judged.collect()} == expected
    assert sum(may_link for _, may_link in expected.values()) == 19


def test_rows_without_or_with_the_same_doc_id_are_each_returned(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "m n o p q r"), (2, "m n o p q r"), (3, "s t u v w x"),
            (None, "a b c d e f"), (None, "y z y z y z"), (4, None)]
    groups = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups.collect()) == [
        (0, 0), (0, 1), (1, 1), (1, 1), (2, 2), (2, 2), (3, 3), (4, 4)]


def test_shingles_are_sent_in_little_memory(monkeypatch):
    monkeypatch.setattr(lone_texts, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = random.Random(4)
    # Made-up texts with 1.6 million shingles in all.
    texts = [" ".join(map(str, rng.choices(range(10 ** 6), k=403))) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": texts})
    tracemalloc.start()
    chunks = {chunk for rows in lone_texts._sent(iter([batch]), shingle_join.shingle_sets, 4, 4, 24) for chunk in rows["chunk"].to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chunks) >= 4 and peak < 60_000_000
