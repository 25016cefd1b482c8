"""Document operators against brute-force versions, on small rows made up here."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from earshot.llm import (benchmark_leaks, exact_dedup, language_codes, license_notices, quality_rules, repeated_passages,
                         secret_scan, shingle_join, source_mixing, url_filter)

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, copies STRING, label STRING, keep_id STRING"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vat", "pim", "dor") for c in ("a", "es", "um", "ik")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_texts():
    """Copies, edited copies, a passage shared by many, one long text, and odd ones."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 50)
    texts = [base, base.upper(), None, None, "", "  ", "one", "One", "É", "é", "two words", prose(rng, 20_000)]
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 30)} {passage}\n{prose(rng, 30)}" for _ in range(15)]
    return texts + [texts[-1]] * 5 + [prose(rng, n) for n in (3, 4, 34, 35, 36, 200)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "c", "l", "k") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, empty):
    groups = {}
    for i, text in enumerate(made_up_texts()):
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect()}
    assert got == expected
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)
    assert exact_dedup.mark_duplicates(empty).count() == 0


def edited_copies():
    """Many copies of one text, each with so many edits that some are similar to it, some to each other and some to none."""
    rng = random.Random(21)
    base = prose(rng, 150).split()
    texts = [" ".join(base)]
    for _ in range(250):
        copy = list(base)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(len(copy))] = rng.choice([f"edit{rng.randrange(10**6)}", f"often{rng.randrange(4)}"])
        texts.append(" ".join(copy[rng.randrange(3):]))
    return texts


@pytest.mark.parametrize("width, percent, texts", [(4, 85, made_up_texts()), (5, 80, made_up_texts()), (5, 80, edited_copies()), (4, 85, edited_copies())])
def test_near_duplicate_groups(spark, empty, width, percent, texts):
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    sets = []
    for text in texts:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert shingle_join.near_duplicate_groups(empty).count() == 0


def test_matches_of_a_pair_count_together_whichever_group_is_larger(spark):
    # Sets 1 and 2 share two shingles; the larger group is that of set 1 for one of them, and of set 2 for the other.
    rows = [(shingle, set_id, place, 10, 2, 0, False, False)
            for place, (shingle, holders) in enumerate([(100, [1, 3, 2]), (200, [1, 4, 2])]) for set_id in holders]
    postings = spark.createDataFrame(rows, "shingle long, set_id long, place int, n long, need int, common int, "
                                           "ends_common boolean, is_common boolean")
    groups = spark.createDataFrame([(1, 1), (3, 1), (2, 2), (4, 2)], "node long, component long")
    compared = spark.createDataFrame([], "a long, b long, both int, similar boolean, " + ", ".join(f"{x}_lacks{i} long" for x in "ab" for i in range(4)))
    assert [tuple(r) for r in shingle_join._pairs_between(postings, groups, compared, 80).collect()] == [(1, 2)]


def test_repeated_passages(docs, empty):
    texts = [words(t) for t in made_up_texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    documents, parts = repeated_passages.remove_repeats(docs)
    kept = {r.doc_id: r.kept_text for r in parts.collect()}
    for row in documents.collect():
        w = texts[row.doc_id]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        if row.copies > 1 and len(w) >= 35:
            assert len(gone) == len(w)
        else:
            assert kept.get(row.keep.doc_id, " ".join(w)) == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert repeated_passages.remove_repeats(empty)[0].count() == 0


def test_passages_of_texts_without_an_id_are_repeats(spark):
    rng = random.Random(9)
    passage, ends = prose(rng, 50), [prose(rng, 20) for _ in range(3)]
    rows = [(None, f"{passage} {ends[0]}"), (1, f"{passage} {ends[0]}"), (2, f"{passage} {ends[1]}"), (None, ends[2])]
    _, parts = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {r.kept_text for r in parts.collect()} == {ends[0], ends[1]}


def test_mix_meets_targets_and_repeats_itself(spark, empty):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 60)) or None, "", "hot" if i % 3 else rng.choice(["a", "b", None]), 0, "", "", "")
            for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_mixing.copies(docs).collect()
    assert sorted(map(tuple, source_mixing.copies(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert source_mixing.copies(empty).count() == 0


def test_longer_documents_are_likelier_in_the_mix(spark):
    rows = [(i, "word " * (100 if i % 2 else 900), "all" if i < 4000 else "other") for i in range(5000)]
    got = source_mixing.copies(spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING"), weights=(1.0, 1.0)).collect()
    own = [r for r in got if r.source == "all"]
    part = own[0].target / own[0].source_size
    taken = {size: sum(r.copies for r in own if r.size == size) / 2000 for size in (100, 900)}
    mean = (0.25 * 100 + 0.75 * 900) / 1000
    expected = {size: part + part * (1 - part) * (share - mean) for size, share in ((100, 0.25), (900, 0.75))}
    assert taken == pytest.approx(expected, abs=0.05) and taken[900] > taken[100] + 0.05


def test_quality_rules_are_learned_from_labels(spark, docs, empty):
    rng = random.Random(3)
    good = [prose(rng, 60) for _ in range(150)]
    rows = [(i, t if i % 2 else re.sub(" ", "### ", t)) for i, t in enumerate(good)] + [(999, None)]
    texts = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1)], "doc_id LONG, quality INT")
    got = quality_rules.score_documents(texts, labels).where("held_out and doc_id < 150").collect()
    assert got and all(r.predicted == r.doc_id % 2 for r in got)
    assert quality_rules.score_documents(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert quality_rules.score_documents(empty, labels).count() == 0


def test_languages(spark, empty):
    said = {"en": "the weather of this town is rather mild in winter", "de": "das wetter der stadt ist im winter recht mild",
            "fr": "le temps de cette ville est assez doux en hiver"}
    train = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(said.items())], "doc_id LONG, text STRING, lang STRING")
    asked = spark.createDataFrame([(1, "the winter in this town"), (2, "im winter ist das wetter"), (3, "123 !"), (4, None)],
                                  "doc_id LONG, text STRING")
    got = {r.doc_id: r.lang_pred for r in language_codes.predict(asked, language_codes.fit(train)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language_codes.predict(asked, language_codes.fit(empty)).collect()} == {"und"}


def test_benchmark_leaks_with_other_names_and_numbers(spark, empty):
    asked = "If Anna buys 12 apples and Bert gives 5 km of rope back to Anna how many apples are left on the table"
    other = asked.replace("Anna", "Carla").replace("12", "31")
    mixed = asked.replace("Anna", "Carla", 1)
    rng = random.Random(5)
    docs = spark.createDataFrame([(1, f"{prose(rng, 40)} {asked}. {prose(rng, 9)}"), (2, f"{prose(rng, 3)} {other}"),
                                  (3, prose(rng, 500)), (4, None), (5, mixed)], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "too short")], "item_id LONG, text STRING")
    got = {(r.doc_id, r.item_id): r.verbatim for r in benchmark_leaks.leaks(docs, items).collect()}
    # In document 5, one of the two mentions of a name differs: one word of 21 disagrees.
    assert got == {(1, 7): True, (2, 7): False, (5, 7): False}
    assert benchmark_leaks.leaks(empty, items).count() == 0 == benchmark_leaks.leaks(docs, items.limit(0)).count()


def leaked(spark, texts, asked):
    """doc_id, item_id and the whole row of every leak, ids being places in the lists."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id LONG, text STRING")
    return {(r.doc_id, r.item_id): r for r in benchmark_leaks.leaks(docs, items).collect()}


def test_leaks_with_inserted_and_dropped_words(spark):
    rng = random.Random(6)
    asked = "the baker sells 12 rolls each morning and then Anna carries 5 km of rope along the river to her old house"
    changed = [asked.replace("then", "then quickly"), asked.replace("Anna", "Mary Ann"), asked.replace("5 km", "5km"),
               asked.replace(" then", "")]
    got = leaked(spark, [f"{prose(rng, 20)} {t} {prose(rng, 20)}" for t in changed] + [prose(rng, 60)], [asked])
    assert set(got) == {(i, 0) for i in range(len(changed))}
    assert not any(r.verbatim for r in got.values()) and all(r.coverage > 0.85 for r in got.values())


def test_short_and_number_heavy_questions_leak_at_every_place(spark):
    asked = ["who wrote the red book", "who of them wrote the old red book", "who of them wrote the old red book here",
             "add 3 7 12 5 9 14 2 6 and 8 4 11 13 1"]
    rng = random.Random(7)
    texts = [f"{prose(rng, before)} {q} {prose(rng, 9)}" for q in asked for before in range(4)]
    got = leaked(spark, texts, asked)
    assert all(got[i, i // 4].verbatim and got[i, i // 4].at == i % 4 for i in range(len(texts)))


def test_everyday_phrases_of_a_benchmark_drop_no_documents(spark, empty):
    asked = "who of them wrote the old red book"
    docs = spark.createDataFrame([(1, "they wrote it"), (2, f"tell me {asked}"), (None, asked), (3, None), (1, "they wrote it")],
                                 "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "wrote"), (2, asked), (3, None)], "item_id LONG, text STRING")
    assert sorted(r.text or "" for r in benchmark_leaks.without_leaks(docs, items).collect()) == ["", "they wrote it", "they wrote it", asked]
    assert {r.item_id for r in benchmark_leaks.short_items(items).collect()} == {1, 3}
    assert benchmark_leaks.without_leaks(docs, items.limit(0)).count() == 5


def test_slots_that_do_not_fit_count_as_disagreeing_words(spark):
    asked = "today Tom has 3 apples and 5 pears in the basket and gives them to his sister"
    one_value = asked.replace("Tom", "Sam").replace("3", "4").replace("5", "4")
    names = "Tom met Tom when Tom saw Tom and Tom told Tom that Tom knew Tom"
    others = "Tom met Ann when Eva saw Ian and Leo told Max that Kim knew Zoe"
    got = leaked(spark, [one_value, others], [asked, names])
    assert set(got) == {(0, 0)} and (got[0, 0].coverage, got[0, 0].changed_slots) == (1, 3)


def test_license_alignment():
    templates = license_notices.parsed(license_notices.known_templates())
    found = license_notices.notices("Some text. Licensed under the Apache License,\nVersion 2.0! And more.", templates, 0.8)
    assert [(f[0], f[1]) for f in found] == [("Apache-2.0", 1.0)]
    assert license_notices.notices("a license to sing", templates, 0.8) == []
    assert license_notices.align("a b c d".split(), "x a c b d".split()) in ([(0, 1), (1, 3), (3, 4)], [(0, 1), (2, 2), (3, 4)])


def test_licenses_are_told_apart_by_name_and_version():
    templates = license_notices.parsed(license_notices.known_templates())
    said = {"Released under the MIT License": "MIT", "Released under the BSD License": "BSD", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
            "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
            "Licensed under the Mozilla Public License, v. 2.0": "MPL-2.0", "Released under the ISC License": "ISC"}
    for kind, short in (("", "GPL"), ("Lesser ", "LGPL"), ("Affero ", "AGPL")):
        said[f"This work is licensed under the GNU {kind}General Public License, version 3"] = f"{short}-3.0"
        said[f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, "
             "either version 3 of the License"] = f"{short}-3.0"
    said["This work is licensed under the GNU General Public License, version 2"] = "GPL-2.0"
    found = {text: [f[0] for f in license_notices.notices(f"Some words. {text}. More words.", templates, 0.8)] for text in said}
    assert found == {text: [name] for text, name in said.items()}
    for name in license_notices.TITLES:
        text = (Path(license_notices.__file__).parent / "licenses" / f"{name}.txt").read_text()
        assert [(f[0], f[1] > 0.99) for f in license_notices.notices(f"Some words. {text}", templates, 0.8)] == [(name, True)]


def test_a_notice_may_lack_the_rarest_word_of_its_template():
    templates = license_notices.parsed({"Apache-2.0": ["Licensed under the Apache License, Version 2.0"]})
    rng = random.Random(8)
    notice = "Licensed under the Apache License 2.0"
    text = f"{prose(rng, 50)} {notice} {prose(rng, 50)} version {prose(rng, 50)} {notice} {prose(rng, 50)}"
    assert license_notices.notices(text, templates, 0.8) == [("Apache-2.0", 6 / 7, 50, 56)]


def test_url_rules_and_model(spark):
    urls = [(i, f"https://{'casino-win' if i % 4 == 0 else 'garden'}{i % 9}.site.org/x/{i}") for i in range(120)]
    urls += [(200, "http://WWW.Example.com/en/1?x"), (201, "http://a.net/es/"), (202, None), (203, "no url"), (204, "http://b.example.com/en/")]
    pages = spark.createDataFrame(urls, "page_id LONG, url STRING")
    labelled = pages.where("page_id < 60").selectExpr("url", "int(url LIKE '%casino%') AS label")
    got = {r.page_id: r for r in url_filter.judge(pages, labelled).collect()}
    assert all((got[i].verdict == "block") == (i % 4 == 0) for i in range(60, 120))
    assert (got[200].rule, got[200].host, got[200].path) == ("www.example.com/en/", "www.example.com", "/en/1")
    assert got[201].verdict == got[204].verdict == "block" and got[202].host == got[203].path == ""


def test_secrets_are_told_from_hashes(spark):
    # Credentials and hashes made up for the test.
    token = [f"{i:02d}f3c9a1b7e5d2{i * 7919:08x}" for i in range(60)]
    known = [(t, f'token = "' if i % 2 else "commit ", " next", None, i % 2) for i, t in enumerate(token)]
    labelled = spark.createDataFrame(known, "candidate STRING, before STRING, after STRING, path STRING, label INT")
    docs = spark.createDataFrame([(1, 'set token = "99ab3c9a1b7e5d200aa" now'), (2, "see commit 99ab3c9a1b7e5d200aa now"), (3, None)],
                                 "doc_id LONG, text STRING")
    assert [r.doc_id for r in secret_scan.scan(docs, labelled).collect()] == [1]
    assert secret_scan.scan(docs, labelled.limit(0)).count() == 2


def test_secret_candidates_are_the_values_of_assignments(spark):
    # Credentials made up for the test.
    key = "0f3c9a1b7e5d2a4468bc0f3c9a1b7e5d"
    said = {f"API_KEY={key}": key, f"https://a.org/x?access_token={key}&page=2": key, f"deploy_secret_key_v2={key}": key,
            'password = "hunter!x"': "hunter!x", "db_password: correcthorse.": "correcthorse", f"see {key[:22]}== here": f"{key[:22]}==",
            f'token = "{key}"': key}
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(said)], "doc_id LONG, path STRING, text STRING")
    rows = secret_scan.with_features(secret_scan.candidates(docs)).collect()
    assert {r.doc_id: r.candidate for r in rows} == dict(enumerate(said.values())) and len(rows) == len(said)
    assert all(r.assigned == r.secret_before == (r.doc_id != 5) for r in rows)
