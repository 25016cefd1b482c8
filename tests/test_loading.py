"""Loads into a warehouse: counters, reloads, recovery and the track merge."""

import datetime as dt
import os
import random
import tempfile

import pytest
from earshot.plans import load_jobs, loading, repair
from earshot.plans.checks import (check_listen_id_consistency_of, check_listen_id_unique_of, check_listen_not_null_of,
                                  check_listen_track_orphans_of)
from earshot.sources import tables

# Made-up export files: a duplicate within and across files, corrupt and rejected
# lines, NULL against empty release name, and a '|' collision between files.
FILE_A = [
    '{"user_name":"ana","listened_at":1551398400,"recording_msid":"r1","track_metadata":{"artist_name":"Alder","track_name":"One","release_name":"First","additional_info":{"recording_msid":"r1","artist_msid":"a1","release_msid":"l1"}}}',
    '{"user_name":"ana","listened_at":1551398400,"recording_msid":"r1","track_metadata":{"artist_name":"Alder","track_name":"One","release_name":"First","additional_info":{"recording_msid":"r1","artist_msid":"a1","release_msid":"l1"}}}',
    '{"user_name":"ana","listened_at":1551398400,"recording_msid":"r2","track_metadata":{"artist_name":"Birch","track_name":"Two"}}',
    '{"user_name":"ana","listened_at":1551484799,"track_metadata":{"artist_name":"Alder","track_name":"One","release_name":"First","additional_info":{"recording_msid":"r1","artist_msid":"a1","release_msid":"l1"}}}',
    '{"user_name":"ana","listened_at":15514',
    '',
    '{"user_name":"bo","listened_at":1551484800,"recording_msid":"r1","track_metadata":{"artist_name":"Alder","track_name":"One","release_name":"First","additional_info":{"recording_msid":"other","artist_msid":"a1","release_msid":"l1"}}}',
    '{"listened_at":1551398400}',
    '{"user_name":"dee","listened_at":null}',
    '{"user_name":"cy","listened_at":1551398399}',
    '42',
    '{"user_name":"eli","listened_at":1551398400} tail',
    '{"user_name":"ana","listened_at":1551528000,"recording_msid":"r2","track_metadata":{"artist_name":"Birch","track_name":"Two"}}',
    '{"user_name":"ana","listened_at":1551614400,"recording_msid":"r2","track_metadata":{"artist_name":"Birch","track_name":"Two"}}',
    '{"user_name":"ana","listened_at":1552219200,"track_metadata":{"artist_name":"x|y","track_name":"z"}}',
]
FILE_B = [
    '{"user_name":"ana","listened_at":1551398400,"extra":[1],"recording_msid":"r1","track_metadata":{"artist_name":"Alder","track_name":"One","release_name":"First","additional_info":{"recording_msid":"r1","artist_msid":"a1","release_msid":"l1"}}}',
    '{"user_name":"bo","listened_at":1551441600,"recording_msid":"r2","track_metadata":{"artist_name":"Birch","track_name":"Two","release_name":""}}',
    '{"user_name":"bo","listened_at":1552219200,"track_metadata":{"artist_name":"x","track_name":"y|z"}}',
    '{"user_name":"","listened_at":1551441600,"track_metadata":{"artist_name":"Émile","track_name":"Été"}}',
]
T1 = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 7, 16, tzinfo=dt.timezone.utc)
T3 = dt.datetime(2026, 7, 17, tzinfo=dt.timezone.utc)


def batch(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "source_file STRING, line_number BIGINT, line STRING")


def counters(summary):
    return [(r.source_file, r.lines, r.staged, r.inserted, r.corrupted, r.rejected) for r in summary.collect()]


def state(wh):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    return (rows(wh.quarantine()), rows(wh.staging()), rows(wh.tracks()), rows(wh.listens()))


def test_missing_or_hidden_files_fail_before_writing(spark, tmp_path):
    from earshot.sources.exports import ExportInputError
    good = tmp_path / "in"
    good.mkdir()
    (good / "ok.jsonl").write_text(FILE_A[0] + "\n", encoding="utf-8")
    (good / "_hidden.jsonl").write_text(FILE_A[0] + "\n", encoding="utf-8")
    with pytest.raises(ExportInputError):
        load_jobs.load_export_files(spark, str(good), os.devnull)
    with pytest.raises(ExportInputError):
        load_jobs.load_export_files(spark, str(tmp_path / "missing.jsonl"), os.devnull)


def test_recordings_gain_attributes_instead_of_rows(spark):
    staged = loading.staged_rows(loading.classified_lines(
        batch(spark, "a.jsonl", FILE_A).unionByName(batch(spark, "b.jsonl", FILE_B))))
    columns = "track_key STRING, recording_msid STRING, artist_msid STRING, release_msid STRING, artist_name STRING, track_name STRING, release_name STRING"
    track = spark.createDataFrame([("k1", "r2", "a2", None, None, "Old", None), ("k2", "r2", "a1", "l9", "Z", "Z", "Z"),
                                   ("k3", "", "a", "a", "a", "a", "a"), ("k4", None, "a", "a", "a", "a", "a")], columns)
    got = {tuple(r) for r in loading.upsert_recordings_of(staged, track).collect()}
    assert got == {("r1", "a1", "l1", "Alder", "One", "First"), ("r2", "a2", None, "Birch", "Two", "")}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_repaired_listens_pass_all_checks(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    repaired = repair.repair_stored_listens(spark, folder, str(tmp_path))
    log, track = tables.listen_log(spark, folder), tables.track_dim(spark, folder)
    for found in (check_listen_id_unique_of(repaired), check_listen_track_orphans_of(repaired, track), check_listen_not_null_of(repaired),
                  check_listen_id_consistency_of(repaired)):
        assert found.count() == 0
    again = repair.mended_listens(repair.with_fault(repaired, track))
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0
    aside = spark.read.parquet(str(tmp_path / "set_aside"))
    keys = {r.track_key for r in track.collect()}
    assert sorted(r.set_aside_because for r in aside.collect()) == sorted(
        "no_track" if r.track_key is None else "unknown_track" for r in log.collect() if r.track_key not in keys)
