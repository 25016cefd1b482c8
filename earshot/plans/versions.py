"""What changed between two deliveries of a source, and between the versions of a track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonlines import classify_lines
from ..schemas import TRACK_ATTRIBUTES
from ..sources import tables

_LINE = ["source_file", "line_number"]


def source_redelivery_diff_of(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """The line numbers at which a source's new delivery differs from its earlier one.

    ``change`` is added, removed or changed. Whether a text occurs anywhere in
    the other delivery tells lines that only moved from lines that are new.
    Texts are looked up by their SHA-256, so only changed lines and digests are
    shuffled for it. Sources that only one side holds give no rows.
    """
    new = lines.join(earlier.select("source_file").distinct(), "source_file", "left_semi").select(*_LINE, "line")
    old = earlier.join(lines.select("source_file").distinct(), "source_file", "left_semi").select(
        *_LINE, F.col("line").alias("earlier_line"))
    change = (F.when(F.col("earlier_line").isNull(), "added").when(F.col("line").isNull(), "removed").otherwise("changed"))
    differing = (new.join(old, _LINE, "full_outer").where(~F.col("line").eqNullSafe(F.col("earlier_line")))
                 .select(*_LINE, change.alias("change"), "earlier_line", "line"))

    def known(side: DataFrame, text: str, digest: str, found: str) -> DataFrame:
        return side.select("source_file", F.sha2(text, 256).alias(digest)).distinct().withColumn(found, F.lit(True))

    looked_up = (differing.withColumn("_old", F.sha2("earlier_line", 256)).withColumn("_new", F.sha2("line", 256))
                 .join(known(new, "line", "_old", "_kept"), ["source_file", "_old"], "left")
                 .join(known(old, "earlier_line", "_new", "_known"), ["source_file", "_new"], "left"))
    return looked_up.select(
        *_LINE, "change", "earlier_line", "line",
        F.when(F.col("earlier_line").isNotNull(), F.coalesce("_kept", F.lit(False))).alias("earlier_text_kept"),
        F.when(F.col("line").isNotNull(), F.coalesce("_known", F.lit(False))).alias("new_text_known"))


def source_redelivery_counts_of(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per re-delivered source, how many lines were added, removed and changed; zeros for an equal delivery."""
    sources = lines.select("source_file").distinct().join(earlier.select("source_file").distinct(), "source_file", "left_semi")
    counts = source_redelivery_diff_of(lines, earlier).groupBy("source_file").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "changed")])
    return sources.join(counts, "source_file", "left").select(
        "source_file", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")])


def quarantined_lines_redelivered_of(quarantine: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of each quarantined line whose source was delivered again.

    ``status`` is that of the line now delivered in its place, or absent if there
    is none; ``same_text`` tells whether the sender left it as it was. Only the
    lines in quarantined places are parsed.
    """
    held = (quarantine.select(*_LINE, "raw_json")
            .join(lines.select("source_file").distinct(), "source_file", "left_semi"))
    placed = held.join(lines.select(*_LINE, "line"), _LINE, "left")
    return classify_lines(placed).select(
        *_LINE, F.when(F.col("line").isNull(), "absent").otherwise(F.col("status")).alias("status"),
        F.when(F.col("line").isNotNull(), F.col("line").eqNullSafe(F.col("raw_json"))).alias("same_text"))


def track_attribute_history_of(versions: DataFrame) -> DataFrame:
    """One row per attribute that a load changed, against the track's row of the load before it.

    NULL differs from the empty string; other values are compared byte for byte.
    """
    loads = Window.partitionBy("track_key").orderBy("load_seq")
    pairs = versions.select("track_key", "load_seq", F.struct(*TRACK_ATTRIBUTES).alias("now"),
                            F.lag(F.struct(*TRACK_ATTRIBUTES)).over(loads).alias("before")).where(F.col("before").isNotNull())
    attributes = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"before.{a}").alias("old_value"),
                                    F.col(f"now.{a}").alias("new_value")) for a in TRACK_ATTRIBUTES])
    return (pairs.select("track_key", "load_seq", F.inline(attributes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


# ---------------------------------------------------------------- jobs over a tables folder

def source_redelivery_diff(spark, tables_dir):
    return source_redelivery_diff_of(tables.export_lines(spark, tables_dir), tables.earlier_lines(spark, tables_dir))


def source_redelivery_counts(spark, tables_dir):
    return source_redelivery_counts_of(tables.export_lines(spark, tables_dir), tables.earlier_lines(spark, tables_dir))


def quarantined_lines_redelivered(spark, tables_dir):
    return quarantined_lines_redelivered_of(tables.quarantine_log(spark, tables_dir), tables.export_lines(spark, tables_dir))


def track_attribute_history(spark, tables_dir):
    return track_attribute_history_of(tables.track_versions(spark, tables_dir))
