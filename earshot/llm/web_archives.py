"""Web archives in the WARC format: written with an index, read by byte range.

Every task writes archive files of its own and lists what it wrote: the file,
offset and length of each record, with its URL and digest. A reader selects rows
of this index first. It then orders them by place, joins neighbouring records
into one range, and reads only these ranges. So a few records of a large archive
cost a few reads, and a file of any size is read by many tasks.

Records are compressed one by one, as archive tools expect. A page that has the
content of another is stored as a revisit, which names that page and has no
content of its own.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import scratch_path
from .storage import map_batches, read, stored

SMALLEST_REVISITED = 100
FILE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 64 << 20
RECORD_ID = "urn:page:"
#: Characters that stay as they are in the URL of a record; others, such as line ends, are percent-encoded.
URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            written: str) -> bytes:
    """One record; a revisit keeps the response's headers, and with them the size of its content."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    name = f"{RECORD_ID}{page_id}" if page_id is not None else uuid.uuid4().urn
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {written}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=URL_CHARACTERS)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(name: str | None) -> int | None:
    name = (name or "").strip("<>")
    return int(name.removeprefix(RECORD_ID)) if name.startswith(RECORD_ID) else None


def parsed_record(record: bytes) -> dict:
    """The columns of RECORDS from one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b": ", 1)[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length: ")]
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != stated:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload_digest": stated, "payload_bytes": int(sizes[0]), "payload": payload if response else None}


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, written: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    out, name, offset = None, "", 0
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            if out is None or offset >= file_bytes:
                if out is not None:
                    out.close()
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            member = gzip.compress(_record(page["page_id"], page["url"], page["payload"], page["digest"], page["refers_to"], written),
                                   compresslevel=5, mtime=0)
            out.write(member)
            rows.append({"page_id": page["page_id"], "url": page["url"], "digest": page["digest"],
                         "record_type": "response" if page["refers_to"] is None else "revisit",
                         "file": name, "offset": offset, "length": len(member)})
            offset += len(member)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string()),
                ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, folder: str, smallest: int = SMALLEST_REVISITED,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive pages (page_id, url, html) in `folder`; returns the index, a row per record.

    Of pages with equal content of at least `smallest` bytes, that with the
    smallest page_id is a response and the others revisit it. Null content
    counts as empty. Rows that repeat the page_id of a response with its content
    are responses too. Pages without a page_id get a random record id; they can
    revisit others, but none revisits them. No pages give an empty index.

    `folder` is a URI or path that all tasks can write to, on a local, shared,
    S3, GCS or HDFS file system. Files that the index does not name are left
    from tasks that failed, and can be ignored.
    """
    spark = pages.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("payload") >= smallest).select("page_id", "digest")
    first = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1 and refers_to is not null").drop("n"))
    # Only ids and digests meet here; the content is joined to the few pages that revisit another.
    revisits = stored(large.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct(), "revisits")
    known = revisits.select(F.coalesce("page_id", F.lit(-1)).alias("_page"), F.col("page_id").isNull().alias("_none"),
                            F.col("digest").alias("_digest"), "refers_to")
    rows = rows.join(known, (F.coalesce("page_id", F.lit(-1)) == F.col("_page")) & (F.col("page_id").isNull() == F.col("_none"))
                     & (F.col("digest") == F.col("_digest")), "left").select("page_id", "url", "payload", "digest", "refers_to")
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(map_batches(rows, _write, INDEX, folder=folder, file_bytes=file_bytes, written=written), "archive-index")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Read index rows, ordered by place, in ranges that join records lying close together."""
    store, root = fs.FileSystem.from_uri(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    name, source = None, None
    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
        at = 0
        while at < len(places):
            file, start, length = places[at]
            end, stop = at + 1, start + length
            while (end < len(places) and places[end][0] == file and places[end][1] - stop <= GAP_BYTES
                   and places[end][1] + places[end][2] - start <= RANGE_BYTES):
                stop = max(stop, places[end][1] + places[end][2])
                end += 1
            if file != name:
                name, source = file, store.open_input_file(f"{root}/{file}")
            data = source.read_at(stop - start, start)
            yield pa.RecordBatch.from_pylist([parsed_record(zlib.decompress(data[o - start:o - start + n], wbits=31))
                                              for _, o, n in places[at:end]], schema)
            at = end


def read_records(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records that rows of an index name: all of it, or any selection.

    Returns the columns of RECORDS, with URLs as archived; a revisit has no payload, but the digest and
    size of the full content. A response whose content does not fit its digest
    raises an error. An empty selection gives an empty result.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // task_bytes + 1)
    ordered = (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
               .sortWithinPartitions("file", "offset"))
    return map_batches(ordered, _read, RECORDS, folder=folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of every page, read back from them."""
    folder = scratch_path(spark, "archives")
    index = write_archives(read(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
