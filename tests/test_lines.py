"""Line classification and content keys against a plain-Python statement of the rules."""

import pytest
from pyspark.sql import functions as F

from earshot.functions.jsonlines import classify_lines
from earshot.plans import load_jobs, loading
from earshot.sources import tables

from .reference_lines import attributes, classify, keys, user


def _lines(spark, folder):
    return tables.export_lines(spark, folder)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_classification_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.source_file, r.line_number): (r.status, r.reason)
           for r in load_jobs.classify_export_lines(spark, folder).collect()}
    rows = _lines(spark, folder).collect()
    assert len(got) == len({(r.source_file, r.line_number) for r in rows})
    wrong = []
    for r in rows:
        status, reason, _ = classify(r.line)
        if got[(r.source_file, r.line_number)] != (status, reason):
            wrong.append((r.line[:80], got[(r.source_file, r.line_number)], (status, reason)))
    assert not wrong, wrong[:10]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_keys_match_python_hashes(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.source_file, r.line_number): (r.track_key, r.listen_id)
           for r in load_jobs.compute_listen_keys(spark, folder).collect()}
    checked = 0
    for r in _lines(spark, folder).collect():
        status, _, fields = classify(r.line)
        if status != "staged":
            assert (r.source_file, r.line_number) not in got
            continue
        assert got[(r.source_file, r.line_number)] == keys(fields), r.line[:120]
        checked += 1
    assert checked > 0


def test_made_up_lines(spark):
    # Made-up export lines covering the odd cases the classifier must tell apart.
    lines = [
        '{"user_name":"ana","listened_at":1551398400}',
        '  {"user_name":"ana","listened_at":"1551398400"}  ',
        '{"user_name":"ana","listened_at":1.5e9}',
        '{"user_name":"ana","listened_at":1551398400.5}',
        '{"user_name":"ana","listened_at":-0.5}',
        '', '   ', '﻿{"user_name":"a","listened_at":1}',
        "{'user_name':'a','listened_at':1}", '{"user_name":"a","listened_at":1,}',
        '{"user_name":"a","listened_at":01}', '{"user_name":"a","listened_at":1} tail',
        '{"user_name":"a","listened_at":1}{"user_name":"b","listened_at":2}',
        '42', 'null', '[{"user_name":"a","listened_at":1}]', '{"listened_at":1}',
        '{"user_name":null,"listened_at":1}', '{"user_name":"a"}', '{"user_name":"a","listened_at":null}',
        '{"user_name":"a","listened_at":"soon"}', '{"user_name":"a","listened_at":true}',
        '{"user_name":"a","listened_at":1e20}', '{"user_name":"a","listened_at":NaN}',
        '{"user_name":"a","listened_at":Infinity}', '{"user_name":"a","listened_at":1,"x":NaN}',
        '{"user_name":"a","user_name":null,"listened_at":1}', '{"user_name":"a","listened_at":1,"listened_at":"x"}',
        '{"user_name":"","listened_at":0}', '{"user_name":"\\u00e9","listened_at":1}',
        '{"user_name":"a","listened_at":1,"track_metadata":"text"}',
        '{"user_name":"a","listened_at":1,"track_metadata":{"additional_info":[1]}}',
        '{"user_name":"a","listened_at":"1e3"}', '{"user_name":"a","listened_at":"+12"}',
        '{"user_name":"a","listened_at":" 12"}', '{"user_name":"a","listened_at":+INF}',
    ]
    batch = spark.createDataFrame([("made-up.jsonl", i + 1, line) for i, line in enumerate(lines)],
                                  "source_file STRING, line_number BIGINT, line STRING")
    got = {r.line_number: (r.status, r.reason) for r in loading.classify_export_lines_of(batch).collect()}
    wrong = [(line, got[i + 1], classify(line)[:2]) for i, line in enumerate(lines) if got[i + 1] != classify(line)[:2]]
    assert not wrong, wrong


def test_listened_at_ts_is_utc_wall_time(spark, sf_dir):
    staged = load_jobs.staged_listens(spark, sf_dir)
    bad = staged.where(F.col("listened_at_ts") != F.timestamp_add("SECOND", F.col("listened_at"),
                                                                   F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")))
    assert bad.count() == 0


def test_non_string_fields_keep_compact_json(spark):
    # Made-up staged lines whose names and ids are numbers, booleans, objects or arrays.
    lines = [
        '{"user_name": 42, "listened_at": 1, "track_metadata": {"artist_name": 1.50, "track_name": true}}',
        '{"user_name": "a", "listened_at": 2, "recording_msid": 7, "track_metadata": {"release_name": false}}',
        '{"user_name": "a", "listened_at": 3, "track_metadata": {"track_name": {"b": [1, 2.0e3, null], "a": "x"}}}',
        '{"user_name": "a", "listened_at": 4, "track_metadata": {"artist_name": ["é", "\\u00e9", "q\\"t"]}}',
        '{"user_name": {"n": 1}, "listened_at": 5, "track_metadata": {"additional_info": {"artist_msid": -0.0}}}',
        '{"user_name": "a", "listened_at": 6, "recording_msid": null,'
        ' "track_metadata": {"additional_info": {"recording_msid": [], "release_msid": {}}}}',
        '{"user_name": "a", "listened_at": 7, "recording_msid": "", "track_metadata": {"track_name": 1E+2}}',
    ]
    batch = spark.createDataFrame([("made-up.jsonl", i + 1, line) for i, line in enumerate(lines)],
                                  "source_file STRING, line_number BIGINT, line STRING")
    got = {r.listened_at: r for r in loading.staged_listens_of(batch).collect()}
    assert len(got) == len(lines)
    for line in lines:
        status, _, fields = classify(line)
        assert status == "staged", line
        r = got[fields["seconds"]]
        assert (r.recording_msid, r.artist_msid, r.release_msid, r.artist_name, r.track_name, r.release_name) == \
            attributes(fields), line
        assert r.user_name == user(fields), line
        assert (r.track_key, r.listen_id) == keys(fields), line


def test_unicode_blanks_trailing_line_feeds_nan_and_bad_bytes(spark):
    # Made-up lines: each breaks one rule that ASCII-only or lenient matching would miss.
    lines = spark.createDataFrame([(1, " 　"), (2, '{"user_name":"a","listened_at":"12\\n"}'),
                                   (3, '{"user_name":"a","listened_at":12,"track_metadata":{"artist_name":NaN}}')],
                                  "n INT, line STRING")
    bad = spark.sql("SELECT 4 AS n, CAST(unhex(hex('{\"user_name\":\"a') || 'FF' || hex('\",\"listened_at\":12}')) AS STRING) AS line")
    got = {r.n: (r.status, r.reason, r.artist_name) for r in classify_lines(lines.unionByName(bad)).collect()}
    assert got[1][:2] == ("corrupt", "blank_line")
    assert got[2][:2] == ("rejected", "bad_time")
    assert got[3] == ("staged", None, "NaN")
    assert got[4][0] == "corrupt"
