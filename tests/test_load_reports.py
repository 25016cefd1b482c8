"""Reports about a load, checked against plain-Python versions built from the same lines."""

import datetime as dt
from collections import defaultdict

import pytest

from earshot.plans import load_jobs, reports
from earshot.plans.loading import DEFAULT_LOAD_TIME
from earshot.sources import tables

from .reference_lines import attributes, classify, keys, user, utc_wall


def _staged(spark, folder):
    rows = []
    for r in tables.export_lines(spark, folder).collect():
        status, _, fields = classify(r.line)
        if status != "staged":
            continue
        track, listen = keys(fields)
        rows.append({"source": r.source_file, "user": user(fields), "seconds": fields["seconds"],
                     "ts": utc_wall(fields["seconds"]), "track": track, "listen": listen,
                     "attrs": attributes(fields)})
    return rows


def _winners(spark, folder):
    best = {}
    for r in tables.listen_log(spark, folder).collect():
        key = (r.ingested_at, r.source_file.encode("utf-8"), r.user_name or "", r.listened_at_ts or dt.datetime.min)
        if r.listen_id not in best or key < best[r.listen_id][0]:
            best[r.listen_id] = (key, r)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_new_listens_and_what_they_change(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    staged = _staged(spark, sf_dir)
    log = tables.listen_log(spark, sf_dir).collect()
    stored_ids = {r.listen_id for r in log}
    new = {}
    for s in sorted(staged, key=lambda s: s["source"].encode("utf-8")):
        if s["listen"] not in stored_ids and s["listen"] not in new:
            new[s["listen"]] = s
    got = {r.listen_id: r for r in load_jobs.append_new_listens(spark, sf_dir).collect()}
    assert set(got) == set(new)
    for lid, s in new.items():
        r = got[lid]
        assert (r.user_name, r.listened_at, r.listened_at_ts, r.track_key, r.source_file, r.listen_date) == \
            (s["user"], s["seconds"], s["ts"], s["track"], s["source"], s["ts"].date())

    stored_users = {r.user_name for r in log}
    expected_users = defaultdict(lambda: [None, 0])
    for s in new.values():
        if s["user"] not in stored_users:
            e = expected_users[s["user"]]
            e[0] = s["ts"] if e[0] is None else min(e[0], s["ts"])
            e[1] += 1
    assert {r.user_name: [r.first_listened_at, r.new_listens] for r in
            load_jobs.new_users_in_load(spark, sf_dir).collect()} == dict(expected_users)

    winners = _winners(spark, sf_dir)
    stored_per_day = defaultdict(int)
    for w in winners.values():
        if w.listened_at_ts is not None:
            stored_per_day[w.listened_at_ts.date()] += 1
    stored_user_days = {(r.listened_at_ts.date(), r.user_name) for r in log if r.listened_at_ts is not None}
    affected = defaultdict(lambda: [0, set()])
    for s in new.values():
        day = s["ts"].date()
        affected[day][0] += 1
        if (day, s["user"]) not in stored_user_days:
            affected[day][1].add(s["user"])
    expected = {d: (n, len(u), stored_per_day.get(d, 0)) for d, (n, u) in affected.items()}
    assert {r.listen_date: (r.new_listens, r.new_active_users, r.stored_listens) for r in
            load_jobs.load_affected_days(spark, sf_dir).collect()} == expected

    after = reports.daily_active_users_of(load_jobs.loading.facts_after_load(
        tables.listen_log(spark, sf_dir), load_jobs.append_new_listens(spark, sf_dir)))
    assert [tuple(r) for r in after.collect()] == [tuple(r) for r in
                                                    load_jobs.daily_active_users_after_load(spark, sf_dir).collect()]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_batch_duplicates_and_redeliveries(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    staged = _staged(spark, sf_dir)
    stored_ids = {r.listen_id for r in tables.listen_log(spark, sf_dir).collect()}
    copies = defaultdict(list)
    for s in staged:
        copies[s["listen"]].append(s["source"])
    expected = {lid: (len(c), len(set(c)), lid in stored_ids) for lid, c in copies.items() if len(c) > 1}
    assert {r.listen_id: (r.copies, r.sources, r.stored) for r in
            load_jobs.duplicate_events_in_batch(spark, sf_dir).collect()} == expected

    batch_sources = {r.source_file for r in tables.export_lines(spark, sf_dir).collect()}
    staged_pairs = {(s["source"], s["listen"]) for s in staged}
    expected_missing = {w.listen_id for w in _winners(spark, sf_dir).values()
                        if w.source_file in batch_sources and (w.source_file, w.listen_id) not in staged_pairs}
    got = {r.listen_id for r in load_jobs.redelivered_source_missing_listens(spark, sf_dir).collect()}
    assert got == expected_missing


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_track_variants_and_collisions(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    staged = _staged(spark, sf_dir)
    batch_tuples = {(s["track"],) + s["attrs"] for s in staged}
    assert {tuple(r) for r in load_jobs.batch_distinct_tracks(spark, sf_dir).collect()} == batch_tuples
    dim = {tuple(r) for r in tables.track_dim(spark, sf_dir).collect()}
    dim_keys = {t[0] for t in dim}
    pool = batch_tuples | dim
    variants = defaultdict(set)
    for t in pool:
        variants[t[0]].add(t)
    expected = {k: (len(v), k in dim_keys) for k, v in variants.items() if len(v) > 1}
    assert {r.track_key: (r.variants, r.in_dim) for r in load_jobs.track_key_collisions(spark, sf_dir).collect()} == expected
    by_recording = defaultdict(set)
    for t in pool:
        if t[1] is not None:
            by_recording[t[1]].add(t[0])
    expected = {rec: (len(ks), len(ks & dim_keys)) for rec, ks in by_recording.items() if len(ks) > 1}
    assert {r.recording_msid: (r.track_keys, r.stored_keys) for r in
            load_jobs.recording_key_variants(spark, sf_dir).collect()} == expected


def test_default_load_time_is_used(spark, sf_dir):
    times = {r.ingested_at for r in load_jobs.append_new_listens(spark, sf_dir).select("ingested_at").distinct().collect()}
    assert times == {DEFAULT_LOAD_TIME.replace(tzinfo=None)}
