"""Raw export files: listing, naming and numbering their physical lines.

Spark's text reader has no line-number column, and its default line splitter
drops a byte-order mark. So files are read split on LF only, and each row is
then cut at lone CRs (a CR before the LF is a CRLF ending). Line numbers come
from per-split statistics: every split reads its rows in file order and
``monotonically_increasing_id`` numbers them consecutively within a task, so
a row's line is the lines of earlier splits of its source plus its offset in
the split. Only rows of splits that hold a lone CR, which yields several lines
from one row, need a running sum within their split. The bytes a file's rows
account for, against its size, reveal the byte-order mark the reader dropped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import EXPORT_LINES
from ..session import checkpoint_root

BOM = "﻿"
# Split statistics are broadcast back to the lines while they stay below this size.
MAX_BROADCAST_SPLIT_STATS = 64 * 1024 * 1024
_STATS_ROW_BYTES = 256


class ExportInputError(ValueError):
    """An input file is missing, hidden, or two files claim one source name."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _is_hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_export_files(spark: SparkSession, inputs: str | Sequence[str],
                      source_name: str | None = None,
                      allow_shared_sources: bool = False) -> list[tuple[str, str, int]]:
    """(qualified path, source name, size in bytes) of every input file, in source-name order.

    A folder is listed recursively and each file is named by its path relative
    to the folder; a single file is named by its base name unless
    ``source_name`` is given. Missing and hidden files (a name starting with
    '_' or '.') fail before any data is read, as do two files with one source
    name unless the caller allows it.
    """
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    if not paths:
        raise ExportInputError("no input files")
    found: list[tuple[str, str, int]] = []
    for p in paths:
        fs, hpath = _hadoop(spark, p)
        if not fs.exists(hpath):
            raise ExportInputError(f"input not found: {p}")
        status = fs.getFileStatus(hpath)
        if status.isDirectory():
            root = fs.makeQualified(hpath).toString().rstrip("/")
            it = fs.listFiles(hpath, True)
            while it.hasNext():
                st = it.next()
                file_path = st.getPath().toString()
                rel = file_path[len(root) + 1:]
                found.append((file_path, rel, st.getLen()))
        else:
            file_path = fs.makeQualified(hpath).toString()
            found.append((file_path, posixpath.basename(file_path), status.getLen()))
    for file_path, name, _ in found:
        if any(_is_hidden(part) for part in name.split("/")):
            raise ExportInputError(f"hidden input file: {file_path}")
    if source_name is not None:
        if len(found) != 1:
            raise ExportInputError("a source name can be given for a single file only")
        found = [(found[0][0], source_name, found[0][2])]
    names = [n for _, n, _ in found]
    if len(set(names)) != len(names) and not allow_shared_sources:
        raise ExportInputError("two input files have one source name")
    return sorted(found, key=lambda f: (f[1].encode("utf-8"), f[0]))


def _decoded_path(encoded: F.Column) -> F.Column:
    # The file path column is URI-encoded. Spark writes a space as %20, so any
    # '+' is literal and must survive URL decoding.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _cut_at_cr(text: F.Column) -> F.Column:
    """The lines of a row that ends in LF: a CR before the LF belongs to the ending, any other ends a line.

    Cutting text would replace bytes that are not UTF-8. So rows with a CR are
    cut in a one-byte character set, which keeps every byte as it is.
    """
    one_byte = "ISO-8859-1"
    characters = F.regexp_replace(F.decode(text.cast("binary"), one_byte), r"\r\z", "")
    return F.when(text.contains("\r"), F.transform(
        F.split(characters, "\r", -1), lambda line: F.encode(line, one_byte).cast("string"))).otherwise(F.array(text))


def number_lines(spark: SparkSession, files: Iterable[tuple[str, str, int]]) -> DataFrame:
    """(source_file, line_number, line) of every physical line of the files.

    LF, CRLF and a lone CR end a line; a blank line is a line; a byte-order
    mark opening a file stays in line 1. Files that share a source name are
    numbered one after another in path order.
    """
    files = list(files)
    # One row per input file: the listing the driver already holds.
    names = spark.createDataFrame(
        [(p, n, i, size) for i, (p, n, size) in enumerate(files)],
        "file_path STRING, source_file STRING, file_order INT, file_bytes BIGINT")
    raw = (spark.read.option("lineSep", "\n").text([p for p, _, _ in files])
           .select(F.col("value"),
                   _decoded_path(F.col("_metadata.file_path")).alias("file_path"),
                   F.col("_metadata.file_size").alias("file_size"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("rid")))
    # The scan is read twice, for the split statistics and for the lines; the
    # row ids agree because both reads cut the files into the same splits.
    rows = raw.select("*", _cut_at_cr(F.col("value")).alias("parts")).withColumn("n", F.size("parts"))

    per_split = rows.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min("rid").alias("min_rid"), F.sum("n").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("file_size").alias("file_size"),
        F.max(F.col("n") > 1).alias("has_cr"))
    per_split = per_split.join(names.drop("file_bytes"), "file_path")
    # A file holding only a byte-order mark reads as no rows, yet is one line:
    # it gets a split of its own, so that later files of its source count it.
    bom_bytes = len(BOM.encode("utf-8"))
    bom_only = (names.where(F.col("file_bytes") == bom_bytes)
                .join(per_split.select("file_path"), "file_path", "left_anti")
                .select("file_path", F.lit(0).cast("bigint").alias("block_start"),
                        F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("min_rid"),
                        F.lit(1).cast("bigint").alias("lines"), F.lit(bom_bytes).cast("bigint").alias("bytes"),
                        F.col("file_bytes").alias("file_size"), F.lit(False).alias("has_cr"),
                        "source_file", "file_order"))
    per_split = per_split.unionByName(bom_only)
    per_file = Window.partitionBy("file_path")
    per_source = (Window.partitionBy("source_file").orderBy("file_order", "block_start")
                  .rowsBetween(Window.unboundedPreceding, -1))
    stats = per_split.select(
        "file_path", "block_start", "source_file", "min_rid", "has_cr", "rows",
        F.coalesce(F.sum("lines").over(per_source), F.lit(0)).alias("lines_before"),
        (F.col("block_start") == 0).alias("first_split"),
        # Unaccounted bytes are 3 for a byte-order mark, less 1 when the last line has no LF.
        ((F.first("file_size").over(per_file) - F.sum("bytes").over(per_file)) >= 2).alias("bom"))
    # One small row per split, kept in the shared checkpoint folder so the
    # windows run once and the files are not read again for them.
    checkpoint_root(spark)
    stats = stats.checkpoint()
    n_stats = stats.count()
    if n_stats * _STATS_ROW_BYTES <= MAX_BROADCAST_SPLIT_STATS:
        stats = F.broadcast(stats)
    joined = rows.join(stats, ["file_path", "block_start"])

    # Rows of ordinary splits: one line each, numbered by offset in the split.
    plain = joined.where(~F.col("has_cr")).select(
        "source_file", "parts", "bom", "first_split", "rid", "min_rid",
        (F.col("lines_before") + F.col("rid") - F.col("min_rid")).alias("first_line"))
    # Rows of splits with lone CRs: a running sum of lines within the split.
    in_split = (Window.partitionBy("file_path", "block_start").orderBy("rid")
                .rowsBetween(Window.unboundedPreceding, -1))
    crs = joined.where(F.col("has_cr")).select(
        "source_file", "parts", "bom", "first_split", "rid", "min_rid",
        (F.col("lines_before") + F.coalesce(F.sum("n").over(in_split), F.lit(0))).alias("first_line"))
    numbered = plain.unionByName(crs).select(
        "source_file", "bom", (F.col("first_split") & (F.col("rid") == F.col("min_rid"))).alias("file_start"),
        "first_line", F.posexplode("parts").alias("pos", "line"))
    line = F.when(F.col("bom") & F.col("file_start") & (F.col("pos") == 0),
                  F.concat(F.lit(BOM), F.col("line"))).otherwise(F.col("line"))
    lines = numbered.select("source_file", (F.col("first_line") + F.col("pos") + 1).cast("bigint").alias("line_number"),
                            line.alias("line"))
    bom_lines = stats.where(F.col("rows") == 0).select(
        "source_file", (F.col("lines_before") + 1).cast("bigint").alias("line_number"), F.lit(BOM).alias("line"))
    return lines.unionByName(bom_lines)


def read_export_files(spark: SparkSession, inputs: str | Sequence[str], source_name: str | None = None,
                      allow_shared_sources: bool = False) -> DataFrame:
    """Numbered export lines of a folder or a list of files, with the export_lines schema."""
    files = list_export_files(spark, inputs, source_name, allow_shared_sources)
    return number_lines(spark, files).select(*EXPORT_LINES.fieldNames())


def checkpointed_lines(spark: SparkSession, files: Iterable[tuple[str, str, int]]) -> DataFrame:
    """Numbered export lines, kept in the shared checkpoint folder for a load.

    Line numbers come from row ids of the file scan, so a lost executor must not
    make Spark read the files again, split in another way.
    """
    checkpoint_root(spark)
    return number_lines(spark, files).select(*EXPORT_LINES.fieldNames()).checkpoint()
