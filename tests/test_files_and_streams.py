"""Reading export files with line numbers, and streams that arrive in pieces and restart."""

import datetime as dt
import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from earshot.plans import reports
from earshot.sources import tables
from earshot.sources.exports import read_export_files
from earshot.streaming import listen_reports

BOM = "﻿"


def python_lines(data: bytes) -> list[str]:
    """Physical lines of a file: LF, CRLF and lone CR end a line; a final line needs no terminator."""
    text = data.decode("utf-8")
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "" and re.search(r"(\r\n|\r|\n)$", text):
        parts.pop()
    return parts


# Made-up file contents with every kind of line ending, blank lines, a byte-order mark and no final newline.
FILES = {
    "plain.jsonl": "a\nb\n\nc\n",
    "sub dir/with+plus.jsonl": BOM + '{"x":1}\r\n{"y":2}\r\n',
    "sub dir/cr.jsonl": "one\rtwo\r\rthree\nfour\r\nfive",
    "nested/deeper/long.jsonl": "".join(f"line {i} " + "x" * (i % 50) + ("\r\n" if i % 7 else "\r") for i in range(3000)),
    "bom-only.jsonl": BOM,
    "empty-line.jsonl": "\n",
}


@pytest.fixture()
def export_folder():
    root = tempfile.mkdtemp(prefix="earshot-files-")
    for name, text in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    return root


def test_numbering_matches_python(spark, export_folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(tuple(r) for r in read_export_files(spark, export_folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted((name, i + 1, line) for name, text in FILES.items()
                      for i, line in enumerate(python_lines(text.encode("utf-8"))))
    assert got == expected


def test_shared_source_counts_a_bom_only_file(spark, tmp_path):
    # Made-up files: three parts of one source, the middle one only a byte-order mark.
    parts = {"a": "x\ny\n", "b": BOM, "c": "z\r\nw"}
    paths = []
    for folder, text in parts.items():
        path = tmp_path / folder / "part.jsonl"
        path.parent.mkdir()
        path.write_bytes(text.encode("utf-8"))
        paths.append(str(path))
    got = sorted(tuple(r) for r in read_export_files(spark, paths, allow_shared_sources=True).collect())
    lines = [line for folder in sorted(parts) for line in python_lines(parts[folder].encode("utf-8"))]
    assert got == [("part.jsonl", i + 1, line) for i, line in enumerate(lines)]


def test_round_trip_of_export_lines(spark, small_dir, tmp_path):
    lines = tables.export_lines(spark, small_dir).collect()
    by_source = {}
    for r in sorted(lines, key=lambda r: (r.source_file, r.line_number)):
        by_source.setdefault(r.source_file, []).append(r.line)
    for name, rows in by_source.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in rows).encode("utf-8"))
    got = sorted(tuple(r) for r in read_export_files(spark, str(tmp_path)).collect())
    expected = sorted((name, i + 1, line) for name, rows in by_source.items()
                      for i, line in enumerate(python_lines("".join(x + "\n" for x in rows).encode("utf-8"))))
    assert got == expected


# Made-up lines with bytes that are not UTF-8, alone and beside every kind of line ending.
BROKEN = (b'{"user_name":"ann\xff","listened_at":1}\n{"user_name":"ann\xfe","listened_at":1}\r\n\xe9\r\n \xe9\r{"user_name":"\xc3\xa9","listened_at":2}\r'
          b'{"user_name":"bo","listened_at":3}\n\xe9\xe9\r\rcut \xe2\x82\n{"user_name":"cy","listened_at":4}')


def _split_into_files(spark, df, folder, pieces, seed):
    """Write df as `pieces` Parquet files in random row order, with some rows repeated in a later file."""
    rng = random.Random(seed)
    shuffled = df.withColumn("_k", F.rand(seed)).withColumn("_piece", (F.rand(seed + 1) * pieces).cast("int"))
    repeats = shuffled.where(F.col("_k") < 0.05).withColumn("_piece", F.lit(pieces - 1))
    paths = []
    for p in rng.sample(range(pieces), pieces):
        part = shuffled.unionByName(repeats).where(F.col("_piece") == p).drop("_k", "_piece")
        path = os.path.join(folder, f"part-{len(paths):03d}.parquet")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage_files(paths, folder, upto):
    """Move the first `upto` written parts into the watched folder (a file per part)."""
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, f"in-{i:03d}.parquet")
        if not os.path.exists(target):
            part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, part), target)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_listen_streams_in_pieces_with_restart(spark, sf_dir):
    written = tempfile.mkdtemp(prefix="earshot-pieces-")
    watched = tempfile.mkdtemp(prefix="earshot-watched-")
    paths = _split_into_files(spark, tables.listen_log(spark, sf_dir), written, 5, seed=7)
    root = tempfile.mkdtemp(prefix="earshot-stream-")
    stream = listen_reports.ListenReportStream(spark, root, listen_reports.daily_active_report)
    _stage_files(paths, watched, 2)
    stream.run(watched, max_files_per_trigger=1)
    _stage_files(paths, watched, 5)
    # A new stream object on the same folders resumes after the last committed batch.
    resumed = listen_reports.ListenReportStream(spark, root, listen_reports.daily_active_report)
    got = resumed.run(watched, max_files_per_trigger=2)
    assert _rows(got) == _rows(reports.daily_active_users(spark, sf_dir))
    for report, batch_job in [(listen_reports.top_users_report(10), reports.top_users),
                              (listen_reports.user_daily_counts_report, reports.user_daily_listen_counts),
                              (listen_reports.new_users_report, reports.new_users_per_day),
                              (listen_reports.rolling_active_report(7), reports.rolling_active_users)]:
        assert _rows(report(spark.read.parquet(f"{root}/user_days/batch_id={_last(root)}"))) == \
            _rows(batch_job(spark, sf_dir))


def _last(root):
    return max(int(d.split("=")[1]) for d in os.listdir(f"{root}/user_days") if d.startswith("batch_id="))


def test_micro_batch_load_times_increase_and_replay(spark):
    """Batches started within one second still get distinct, increasing load times; a replay keeps its time."""
    from earshot.streaming.state import batch_load_time
    folder = tempfile.mkdtemp(prefix="earshot-times-")
    times = [batch_load_time(spark, folder, b) for b in range(4)]
    assert all(a < b for a, b in zip(times, times[1:]))
    assert [batch_load_time(spark, folder, b) for b in range(4)] == times
