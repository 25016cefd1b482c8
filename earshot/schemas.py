"""Schemas of the input export and of the four stored tables."""

from pyspark.sql import types as T

EXPORT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("parsed_ok", T.BooleanType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STAGING = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("listened_at", T.LongType()),
    T.StructField("listened_at_ts", T.TimestampNTZType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("release_name", T.StringType()),
    T.StructField("recording_msid", T.StringType()),
    T.StructField("artist_msid", T.StringType()),
    T.StructField("release_msid", T.StringType()),
    T.StructField("track_key", T.StringType()),
    T.StructField("listen_id", T.StringType()),
])

TRACK_ATTRIBUTES = ["recording_msid", "artist_msid", "release_msid", "artist_name", "track_name", "release_name"]

TRACK = T.StructType(
    [T.StructField("track_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRACK_ATTRIBUTES]
)

TRACK_VERSIONS = T.StructType([T.StructField("load_seq", T.LongType())] + TRACK.fields)

LISTENS = T.StructType([
    T.StructField("listen_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("listened_at", T.LongType()),
    T.StructField("listened_at_ts", T.TimestampNTZType()),
    T.StructField("track_key", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LISTEN_COLUMNS = [f.name for f in LISTENS.fields]
STORED_LISTEN_COLUMNS = LISTEN_COLUMNS + ["listen_date"]
