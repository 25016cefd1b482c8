"""License notices beside full texts and mentions; credentials in texts of any length."""

import time
from pathlib import Path

from earshot.llm import license_notices, secret_scan

TEMPLATES = license_notices.parsed(license_notices.known_templates())


def licenses_in(text):
    return [name for name, *_ in license_notices.notices(text, TEMPLATES, license_notices.COVERAGE)]


def full_text(license_id):
    return (Path(license_notices.__file__).parent / "licenses" / f"{license_id}.txt").read_text(encoding="utf-8")


def test_a_notice_after_the_full_text_of_another_license():
    assert licenses_in(full_text("MPL-2.0") + "\nLicensed under LGPL 2.1.") == ["LGPL-2.1", "MPL-2.0"]


def test_mentions_are_no_notices():
    assert licenses_in("We compare the GNU Lesser General Public License version 2.1 with other texts") == []
    assert licenses_in("It is licensed under the GNU Lesser General Public License version 2.1 and others") == ["LGPL-2.1"]


def test_first_sentence_of_a_bsd_license_leaves_its_kind_open():
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    assert licenses_in(f"Copyright. {start} as follows.") == ["BSD"]
    three = license_notices.GRANTS["BSD-3-Clause"][0].replace("*", "")
    assert licenses_in(three) == ["BSD-3-Clause"]


def test_many_mentions_take_seconds():
    text = full_text("GPL-3.0") + " see the GNU General Public License version 3 for this" * 1000
    begun = time.perf_counter()
    assert licenses_in(text) == ["GPL-3.0"]
    assert time.perf_counter() - begun < 20


def test_license_scan_of_odd_tables(spark):
    notice = "Licensed under the MIT License"
    rows = [(1, None, "x"), (2, "", "x"), (3, notice, "x"), (3, notice, "x"), (4, "word " * 50_000 + notice, "x"), (None, notice, "x")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, license STRING")
    got = sorted((r.doc_id or 0, r.license, r.first_word) for r in license_notices.scan(docs).collect())
    assert got == [(0, "MIT", 0), (3, "MIT", 0), (3, "MIT", 0), (4, "MIT", 50_000)]
    assert license_notices.scan(docs.limit(0)).count() == 0


def test_secret_scan_of_odd_tables(spark):
    # Credentials made up for the test.
    key = "0f3c9a1b7e5d2a4468bc0f3c9a1b7e5d"
    labelled = spark.createDataFrame([(f"{i:04d}{key}", "token = '" if i % 2 else "commit ", "", None, i % 2) for i in range(60)],
                                     "candidate STRING, before STRING, after STRING, path STRING, label INT")
    rows = [(1, None), (2, ""), (3, f"token = '{key}'"), (3, f"token = '{key}'"), (4, "word " * 50_000 + f"token = '{key}'"),
            (5, f"commit {key}")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    assert sorted(r.doc_id for r in secret_scan.scan(docs, labelled).collect()) == [3, 3, 4]
    assert secret_scan.scan(docs.limit(0), labelled).count() == 0
