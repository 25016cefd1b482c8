"""Hard negatives against a search through all pairs, on vectors made up here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from earshot.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector string"


def made_up_vectors():
    rng = random.Random(8)
    rows = []
    for i in range(700):
        centre = i % 4
        rows.append((i, [rng.gauss(0.3 if d % 4 == centre else 0, 0.1) for d in range(20)], rng.choice([centre, rng.randrange(4)])))
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(40)]
    return rows + [(2000, None, 1), (2010, [0.1, None], 1), (2020, [math.nan] * 20, 1), (2030, [math.inf] * 20, 2), (2040, [0.1] * 20, None),
                   (2050, [], 1), (2060, [0.5] * 7, 2), (2070, [-0.5] * 20, 9), (None, [0.1] * 20, 1)]


def expected(rows, positives, negatives, low, high):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
               if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, v) in vectors.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in vectors.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(s, j) for s, j, other in scores if other != label and low * -p <= 100 * -s <= high * -p]
            found |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [20_000, 20])
def test_negatives_equal_those_of_all_pairs(spark, anchors_at_once):
    rows = made_up_vectors()
    rounded = [(r.vec_id, r.embedding, r.label) for r in spark.createDataFrame([(*r, "s", "v") for r in rows], SCHEMA).collect()]
    vectors = spark.createDataFrame([(*r, "s", "v") for r in rows], SCHEMA).repartition(3)
    got = hard_negatives(vectors.unionByName(vectors.limit(50)), F.col("vec_id") % 10 == 0, anchors_at_once=anchors_at_once)
    assert {tuple(r) for r in got.collect()} == expected(rounded, 5, 10, 30, 90)


def test_no_vectors_and_no_anchors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [0.5], 1, "", "")], SCHEMA), F.lit(False)).count() == 0
