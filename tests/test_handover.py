"""Exported listens load again as they were; mended quarantine lines are told from those left as they were."""

from earshot.plans import handover, versions
from earshot.plans.loading import staged_listens_of
from earshot.schemas import EXPORT_LINES, TRACK, TRACK_ATTRIBUTES
from pyspark.sql import functions as F

# Listens and tracks made up for the test; names hold quotes, line breaks and words that look like JSON.
TRACKS = [("t1", "r1", None, "", 'He said "no"\n', "NaN", None), ("t2", None, None, None, None, "é \\", "x|y"),
          ("t3", "r1", None, "", 'He said "no"\n', "NaN", None)]
LISTENS = [("Anna", 0, "t1"), ("Anna", 0, "t1"), ("Anna", 0, "t3"), ("", -1, "t2"), ("\tBo ", 253402300799, "t2"),
           ("Bo", 253402300800, "t1"), ("Bo", 5, "t9"), ("Bo", 5, None), (None, 5, "t1")]


def test_exported_files_give_the_stored_listens(spark, tmp_path):
    log = spark.createDataFrame(LISTENS, "user_name STRING, listened_at LONG, track_key STRING")
    tracks = spark.createDataFrame(TRACKS, TRACK)
    written = handover.write_export(log, tracks, str(tmp_path / "export"))
    staged = staged_listens_of(written.select(F.lit("f").alias("source_file"), F.lit(1).cast("long").alias("line_number"), "line"))
    attributes = {t[0]: t[1:] for t in TRACKS}
    want = {(u, at, *attributes[t]) for u, at, t in LISTENS[:5]}
    got = staged.select("user_name", "listened_at", *TRACK_ATTRIBUTES).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert ({r.listen_id for r in staged.collect()} == {r.listen_id for r in written.collect()})
    assert sorted(str(r.listen_date) for r in written.collect()) == ["1969-12-31", "1970-01-01", "9999-12-31"]
    left_out = {r.reason: r.rows for r in handover.export_omissions_of(log, tracks).collect()}
    assert left_out == {"no_user": 1, "bad_time": 1, "unknown_track": 2, "repeated": 2}
    assert handover.write_export(log.limit(0), tracks, str(tmp_path / "empty")).count() == 0


def test_stored_tables_survive_an_export(spark, odd_dir):
    first = handover.export_listens(spark, odd_dir)
    assert first.count() == first.select("listen_id").distinct().count() > 0


def test_state_of_quarantined_lines_after_a_new_delivery(spark):
    good = '{"user_name": "Anna", "listened_at": 5}'
    lines = spark.createDataFrame([("a", 1, "{bad"), ("a", 2, good), ("a", 3, "[]"), ("b", 1, good)], EXPORT_LINES)
    held = spark.createDataFrame([("a", 1, "{bad"), ("a", 2, "{bad"), ("a", 3, "{bad"), ("a", 4, "{bad"), ("c", 1, "{bad")],
                                 "source_file STRING, line_number LONG, raw_json STRING")
    got = {(r.source_file, r.line_number): (r.status, r.same_text)
           for r in versions.quarantined_lines_redelivered_of(held, lines).collect()}
    assert got == {("a", 1): ("corrupt", True), ("a", 2): ("staged", False), ("a", 3): ("rejected", False), ("a", 4): ("absent", None)}
