"""Jobs without reference SQL, checked against plain-Python versions on the same rows."""

import json
from collections import defaultdict

import pytest

from earshot.plans import approx, load_jobs, reports
from earshot.sources import tables

from .reference_lines import classify, keys


def _pairs_last(pairs):
    return dict(pairs)


def _walk(obj, prefix, out):
    for key, value in obj.items():
        path = key if prefix is None else f"{prefix}.{key}"
        if isinstance(value, dict):
            kind = "object"
        elif isinstance(value, list):
            kind = "array"
        elif isinstance(value, str):
            kind = "string"
        elif isinstance(value, bool):
            kind = "boolean"
        elif value is None:
            kind = "null"
        else:
            kind = "number"
        out.add((path, kind))
        if isinstance(value, dict):
            _walk(value, path, out)


def _schema_counts(rows):
    counts = defaultdict(int)
    for r in rows:
        try:
            value = json.loads(r.line, object_pairs_hook=_pairs_last)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        found = set()
        _walk(value, None, found)
        for item in found:
            counts[item] += 1
    return dict(counts)


def test_recording_identity_groups(spark, sf_dir):
    rows = tables.track_dim(spark, sf_dir).collect()
    parent = {r.track_key: r.track_key for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        if r.recording_msid:
            by_key[("r", r.recording_msid)].append(r.track_key)
        if r.artist_name and r.track_name:
            by_key[("t", r.artist_name, r.track_name)].append(r.track_key)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    expected = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r.track_key: (r.group_key, r.group_size) for r in reports.recording_identity_groups(spark, sf_dir).collect()}
    assert got == expected


def _staged_python(spark, folder):
    out = []
    for r in tables.export_lines(spark, folder).collect():
        status, _, fields = classify(r.line)
        if status == "staged":
            out.append((r.source_file, fields, keys(fields)))
    return out


def test_upsert_track_dimension(spark, sf_dir):
    from .reference_lines import attributes
    stored = {r.track_key: list(r)[1:] for r in tables.track_dim(spark, sf_dir).collect()}
    per_source = defaultdict(dict)
    for source, fields, (track, _) in _staged_python(spark, sf_dir):
        attrs = attributes(fields)
        current = per_source[source].get(track)
        key = tuple((a is not None, (a or "").encode("utf-8")) for a in attrs)
        if current is None or key > current[0]:
            per_source[source][track] = (key, attrs)
    table = {k: list(v) for k, v in stored.items()}
    for source in sorted(per_source, key=lambda s: s.encode("utf-8")):
        for track, (_, attrs) in per_source[source].items():
            if track not in table:
                table[track] = list(attrs)
            else:
                table[track] = [new if new is not None else old for new, old in zip(attrs, table[track])]
    got = {r.track_key: list(r)[1:] for r in load_jobs.upsert_track_dimension(spark, sf_dir).collect()}
    assert got == table


def test_approximate_reports_stay_within_bounds(spark, sf_dir):
    exact = {r.date: r.number_active_users for r in reports.daily_active_users(spark, sf_dir).collect()}
    approx_daily = {r.date: r.number_active_users for r in approx.approx_daily_active_users(spark, sf_dir).collect()}
    assert set(exact) == set(approx_daily)
    assert all(abs(approx_daily[d] - n) <= 0.05 * n for d, n in exact.items())
    rolling = {r.date: r.number_active_users for r in reports.rolling_active_users(spark, sf_dir).collect()}
    approx_rolling = {r.date: r.number_active_users for r in approx.approx_rolling_active_users(spark, sf_dir).collect()}
    assert set(rolling) == set(approx_rolling)
    assert all(abs(approx_rolling[d] - n) <= 0.05 * n and (n > 0 or approx_rolling[d] == 0) for d, n in rolling.items())
    total = reports.total_listeners(spark, sf_dir).first()[0]
    assert abs(approx.approx_total_listeners(spark, sf_dir).first()[0] - total) <= 0.05 * total
    per_track = {r.track_key: r for r in reports.user_track_play_counts(spark, sf_dir).groupBy("track_key").agg(
        __import__("pyspark.sql.functions", fromlist=["f"]).sum("plays").alias("listens"),
        __import__("pyspark.sql.functions", fromlist=["f"]).count("*").alias("listeners")).collect()}
    for r in approx.approx_track_listeners(spark, sf_dir).collect():
        assert r.listens == per_track[r.track_key].listens
        assert abs(r.listeners - per_track[r.track_key].listeners) <= 0.05 * per_track[r.track_key].listeners
    counts = defaultdict(list)
    for r in reports.user_daily_listen_counts(spark, sf_dir).collect():
        if r.listen_date is not None:
            counts[r.listen_date].append(r.listens)
    for r in approx.approx_daily_listen_quantiles(spark, sf_dir).collect():
        values = sorted(counts[r.date])
        n = len(values)
        assert r.active_users == n and r.max_listens == values[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
    top = [tuple(r) for r in approx.approx_top_users(spark, sf_dir).collect()]
    assert [(u, float(n)) for u, n in reports.top_users(spark, sf_dir).collect()] == top


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_user_listening_sessions(spark, request, which):
    import datetime as dt

    from earshot.plans import sessions
    folder = request.getfixturevalue(which)
    winners = {}
    for r in tables.listen_log(spark, folder).collect():
        key = (r.ingested_at, r.source_file.encode("utf-8"), r.user_name or "", r.listened_at_ts or dt.datetime.min)
        if r.listen_id not in winners or key < winners[r.listen_id][0]:
            winners[r.listen_id] = (key, r)
    times = defaultdict(list)
    for _, r in winners.values():
        if r.listened_at_ts is not None:
            times[r.user_name].append((r.listened_at_ts - dt.datetime(1970, 1, 1)).total_seconds())
    expected = {}
    for user, ts in times.items():
        ts.sort()
        runs, start, prev, n = [], ts[0], ts[0], 0
        for t in ts:
            if t - prev > 1800:
                runs.append((prev - start, n))
                start, n = t, 0
            prev, n = t, n + 1
        runs.append((prev - start, n))
        expected[user] = (len(runs), len(ts), int(max(r[0] for r in runs)), max(r[1] for r in runs),
                          round(len(ts) / len(runs), 6))
    got = {r.user_name: (r.sessions, r.listens, r.longest_session_seconds, r.longest_session_listens,
                         round(r.mean_session_listens, 6))
           for r in sessions.user_listening_sessions(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("tz", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_daily_active_users_in_zone(spark, sf_dir, tz):
    import datetime as dt
    from zoneinfo import ZoneInfo

    winners = {}
    for r in tables.listen_log(spark, sf_dir).collect():
        key = (r.ingested_at, r.source_file.encode("utf-8"), r.user_name or "", r.listened_at_ts or dt.datetime.min)
        if r.listen_id not in winners or key < winners[r.listen_id][0]:
            winners[r.listen_id] = (key, r)
    days = defaultdict(set)
    users = set()
    for _, r in winners.values():
        if r.listened_at_ts is not None:
            local = r.listened_at_ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz))
            days[local.date()].add(r.user_name)
            users.add(r.user_name)
    got = {r.date: (r.number_active_users, r.percentage_active_users)
           for r in reports.daily_active_users_in_zone(spark, sf_dir, tz).collect()}
    assert {d: n for d, (n, _) in got.items()} == {d: len(u) for d, u in days.items()}
    assert all(abs(p - 100.0 * n / len(users)) <= 0.005 + 1e-9 for n, p in got.values())
