"""Archives written and read back, on pages made up here."""

import gzip
import hashlib

from pyspark.sql import functions as F

from earshot.llm.web_archives import read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string, refers_to string"
SHARED = "<p>same é</p>" * 20
PAGES = [(5, "http://a.org/x y?q=1%20&é", SHARED), (3, None, SHARED), (9, "http://b.org/\r\nX: 1", SHARED), (1, "u", None), (2, "", ""),
         (4, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "x" * 99), (7, "u", "x" * 99), (8, "u", "y" * 100), (10, "u", "y" * 100),
         (11, "u", "long " * 400_000), (None, "n", "no id"), (None, "n", SHARED), (3, None, SHARED)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "d", "r") for r in rows], SCHEMA)


def test_round_trip(spark, tmp_path):
    index = write_archives(pages(spark).repartition(3), str(tmp_path), file_bytes=300)
    got = {(r.page_id, r.url, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else r.payload.decode())
           for r in read_records(index, str(tmp_path)).collect()}
    first = {SHARED: 3, "y" * 100: 8}
    expected = set()
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        target = first.get(html) if first.get(html) != page_id else None
        expected.add((page_id, url and url.replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20").replace("é", "%C3%A9"), "response" if target is None else "revisit", target, hashlib.sha256(data).hexdigest(), len(data),
                      (html or "") if target is None else None))
    assert got == expected
    assert index.count() == len(PAGES)


def test_a_selection_is_read_by_its_ranges(spark, tmp_path):
    index = write_archives(pages(spark).coalesce(1), str(tmp_path))
    chosen = index.where(F.col("page_id").isin(4, 8))
    assert {r.page_id for r in read_records(chosen, str(tmp_path)).collect()} == {4, 8}
    row = chosen.where("page_id = 4").first()
    record = gzip.decompress((tmp_path / row.file).read_bytes()[row.offset:row.offset + row.length])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n")
    assert read_records(index.limit(0), str(tmp_path)).count() == 0


def test_no_pages_give_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
