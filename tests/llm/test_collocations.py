"""Phrase mining against a plain count of all phrases, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from earshot.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    rng = random.Random(11)
    words = ["New", "york", "city", "hall", "the", "of", "old", "é", "İx", "river", "bank", "a\x00b"]
    weights = [3, 3, 2, 1, 12, 9, 2, 1, 1, 2, 2, 1]
    marks = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "\r\n", "?", "\x0b"]
    rows = []
    for i in range(400):
        text = "".join(rng.choices(words, weights)[0] + rng.choice(marks) for _ in range(rng.randrange(40)))
        rows.append((text, ["en", "de", None, "und"][i % 4]))
    long_text = " ".join(rng.choices(words, weights, k=30_000))
    return rows + [(None, "en"), ("", None), (".,;", "fr"), (long_text, "en")] + [("deep in the old river bank", "en")] * 30


def expected(rows, most_words, min_count, top, inside_percent):
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if a >= min_count and len(key[1]) > 1}
    hidden = {(lang, p[i:i + k]) for (lang, p), a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * a >= inside_percent * f[lang, p[i:i + k]]}
    found = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in hidden:
            score, _, left, right = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]])
                                        for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("min_count, top, inside_percent, leaves_per_group", [(5, 10_000, 100, 500_000), (3, 40, 80, 50)])
def test_collocations_equal_a_plain_count(spark, min_count, top, inside_percent, leaves_per_group):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, x, 1, "p") for t, x in rows], "text string, lang string, n long, phrase string").repartition(5)
    got = collocations(docs, 5, min_count, top, inside_percent, leaves_per_group)
    assert {tuple(r) for r in got.collect()} == expected(rows, 5, min_count, top, inside_percent)


def test_scores_stay_exact_beyond_64_bits(spark):
    from earshot.llm import collocations as module
    counts = [("en", "a", 3 * 10 ** 12), ("en", "b", 7 * 10 ** 12 + 1), ("en", "a b", 2 * 10 ** 12 + 3)]
    n = 9 * 10 ** 15 + 7
    tables = (spark.createDataFrame(counts, "lang string, phrase string, f long"), spark.createDataFrame([("en", n)], "lang string, n long"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "phrase_counts", lambda *args: tables)
        row = module.collocations(None).first()
    assert row.score == 1000 * counts[2][2] * n // (counts[0][2] * counts[1][2])


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
