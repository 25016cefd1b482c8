"""A text's language depends on that text alone, whatever rows lie next to it."""

import random

from earshot.llm.language_codes import fit, ngram_buckets, predict

# Words made up for the test, of three invented languages.
WORDS = {"aa": ["in", "town", "thing", "the", "with"], "bb": ["ein", "nicht", "und", "der", "auch"], "cc": ["que", "los", "una", "por", "nada"]}


def test_order_and_partitions_change_nothing(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[x], k=rng.choice([1, 1, 2, 3, 300]))), x) for i, x in enumerate(rng.choices(list(WORDS), k=300))]
    rows += [(1000, "a", None), (1001, "", None), (1002, None, "aa"), (1003, "n", None), (1004, "zz " * 700_000, None)]
    schema = "doc_id long, text string, lang string"
    model = fit(spark.createDataFrame(rows, schema))

    def found(rows, partitions):
        return {tuple(r) for r in predict(spark.createDataFrame(rows, schema).coalesce(partitions), model).collect()}

    first = found(rows, 1)
    assert len(first) == len(rows)
    assert found(rows[::-1], 1) == first == found(rng.sample(rows, len(rows)), 4)


def test_no_ngram_crosses_from_one_text_into_the_next():
    import numpy as np
    texts = [b"in", b"", b"t", b"own town", b"x"]
    offsets = np.cumsum([0, *map(len, texts)])
    together = ngram_buckets(np.frombuffer(b"".join(texts), np.uint8), offsets)
    alone = [ngram_buckets(np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts]
    assert (together == np.concatenate(alone)).all()
