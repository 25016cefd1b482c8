"""Strict classification and flattening of export lines, on the JVM.

A line is *corrupt* unless it is exactly one strict JSON value (RFC 8259,
white space around it allowed, and the bare words NaN, Infinity and -Infinity
accepted as numbers). A valid line is *rejected* when it is not an object,
lacks a user or a time, or its time is not a usable number of seconds.
Otherwise it is *staged*.

Spark's JSON reader is lenient in ways that matter here: it accepts text after
the first value and stops at the first of two values. So each line is parsed
twice, wrapped as ``{"k":LINE}`` and as ``{"k":[LINE]}``. Text that closes the
first wrapper early cannot also close the second, and vice versa, so the line
is one valid value exactly when neither parse reports a corrupt record. The
reader also accepts ``+INF``, ``-INF`` and ``+Infinity``, which we reject by
looking for them outside string literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import listen_id, track_key
from .timefns import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND, epoch_to_utc_wall

BAD = "_bad"

# Reader options for strict JSON: everything lenient is switched off except
# non-numeric numbers, which strict JSON with NaN/Infinity allows.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": BAD,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}

_ANY_VALUE = f"_unused STRING, {BAD} STRING"
_INFO = "recording_msid STRING, artist_msid STRING, release_msid STRING"
_META_TYPED = f"artist_name STRING, track_name STRING, release_name STRING, additional_info STRUCT<{_INFO}>"
_META_LOOSE = "artist_name STRING, track_name STRING, release_name STRING, additional_info STRING"
_EVENT_TYPED = (f"k STRUCT<user_name STRING, listened_at STRING, recording_msid STRING, "
                f"track_metadata STRUCT<{_META_TYPED}>>, {BAD} STRING")
_EVENT_LOOSE = (f"k STRUCT<user_name STRING, listened_at STRING, recording_msid STRING, "
                f"track_metadata STRING>, {BAD} STRING")

# JSON white space, then '{': the value is an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
# Only white space (any kind): a blank line.
_BLANK = r"(?U)^\s*\z"
# A JSON string literal, written so that long strings do not recurse deeply.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A decimal number as text: sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Non-numeric number spellings the strict grammar does not allow.
_LENIENT_WORDS = r"INF|\+Inf"

STATUS_CORRUPT = "corrupt"
STATUS_REJECTED = "rejected"
STATUS_STAGED = "staged"

REASON_BLANK = "blank_line"
REASON_MALFORMED = "malformed_json"
REASON_UNDECODABLE = "invalid_utf8"
REASON_NOT_OBJECT = "not_object"
REASON_NO_USER = "no_user"
REASON_NO_TIME = "no_time"
REASON_BAD_TIME = "bad_time"


def _wrap(line: Column, prefix: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), line, F.lit(suffix))


def _ok(parsed: Column) -> Column:
    return parsed[BAD].isNull()


def _parse_object(text: Column, schema: str) -> Column:
    """from_json on text already known to be a JSON object, else NULL."""
    return F.when(text.startswith("{"), F.from_json(text, schema, STRICT_JSON_OPTIONS))


def classify_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add status, reason and the nine parsed fields of each export line.

    Fields are strings as written when the JSON value is a string, and compact
    JSON text for other values. listened_at becomes whole seconds, rounded
    half away from zero; listened_at_ts is that instant as UTC wall time.
    """
    src = F.col(line)
    is_object = src.rlike(_OBJECT_START)
    wrapped = _wrap(src, '{"k":', "}")
    # Object lines are parsed with nested structs. A nested parent that is not
    # an object makes that parse fail, so such rare lines are parsed again
    # with the parents kept as text.
    typed = F.when(is_object, F.from_json(wrapped, _EVENT_TYPED, STRICT_JSON_OPTIONS))
    staged = df.select(
        "*",
        is_object.alias("_is_object"),
        typed.alias("_typed"),
        _ok(F.from_json(_wrap(src, '{"k":[', "]}"), _ANY_VALUE, STRICT_JSON_OPTIONS)).alias("_ok_array"),
    )
    loose = F.when(
        F.col("_is_object") & ~_ok(F.col("_typed")),
        F.from_json(_wrap(src, '{"k":', "}"), _EVENT_LOOSE, STRICT_JSON_OPTIONS),
    )
    scalar_ok = F.when(~F.col("_is_object"), _ok(F.from_json(_wrap(src, '{"k":', "}"), _ANY_VALUE, STRICT_JSON_OPTIONS)))
    staged = staged.select("*", loose.alias("_loose"), scalar_ok.alias("_scalar_ok"))

    meta_loose = _parse_object(F.col("_loose.k.track_metadata"), _META_LOOSE)
    staged = staged.select("*", meta_loose.alias("_meta_loose"))
    info_loose = _parse_object(F.col("_meta_loose.additional_info"), _INFO)
    staged = staged.select("*", info_loose.alias("_info_loose"))

    typed_ok = F.col("_is_object") & _ok(F.col("_typed"))
    loose_ok = F.col("_is_object") & F.col("_loose").isNotNull() & _ok(F.col("_loose"))
    lenient_word = F.when(
        src.contains("INF") | src.contains("+Inf"),
        F.regexp_replace(src, _STRING_LITERAL, '""').rlike(_LENIENT_WORDS),
    ).otherwise(F.lit(False))
    valid = (
        F.when(F.col("_is_object"), typed_ok | loose_ok).otherwise(F.coalesce(F.col("_scalar_ok"), F.lit(False)))
        & F.col("_ok_array")
        & ~lenient_word
        & F.is_valid_utf8(src)
    )
    # The parser puts quotes around NaN and Infinity where a string is wanted.
    bare_word = (src.contains("NaN") | src.contains("Infinity")) & F.regexp_replace(
        src, _STRING_LITERAL, '""').rlike("NaN|Infinity")

    def pick(typed_path: str, loose_col: Column) -> Column:
        value = F.when(typed_ok, F.col(typed_path)).when(loose_ok, loose_col)
        return F.when(value.isin('"NaN"', '"Infinity"', '"-Infinity"') & bare_word, F.btrim(value, F.lit('"'))).otherwise(value)

    user_name = pick("_typed.k.user_name", F.col("_loose.k.user_name"))
    raw_time = pick("_typed.k.listened_at", F.col("_loose.k.listened_at"))
    top_recording = pick("_typed.k.recording_msid", F.col("_loose.k.recording_msid"))
    artist_name = pick("_typed.k.track_metadata.artist_name", F.col("_meta_loose.artist_name"))
    track_name = pick("_typed.k.track_metadata.track_name", F.col("_meta_loose.track_name"))
    release_name = pick("_typed.k.track_metadata.release_name", F.col("_meta_loose.release_name"))
    nested_recording = pick("_typed.k.track_metadata.additional_info.recording_msid", F.col("_info_loose.recording_msid"))
    artist_msid = pick("_typed.k.track_metadata.additional_info.artist_msid", F.col("_info_loose.artist_msid"))
    release_msid = pick("_typed.k.track_metadata.additional_info.release_msid", F.col("_info_loose.release_msid"))

    # A time is a number, or a string holding a plain decimal number (exponent
    # allowed, no surrounding space), rounded half away from zero.
    seconds = F.when(F.col("_raw_time").rlike(_DECIMAL_TEXT), F.expr("try_cast(_raw_time AS DECIMAL(38, 0))"))
    staged = staged.select(
        *df.columns,
        valid.alias("_valid"),
        user_name.alias("user_name"),
        raw_time.alias("_raw_time"),
        artist_name.alias("artist_name"),
        track_name.alias("track_name"),
        release_name.alias("release_name"),
        F.coalesce(top_recording, nested_recording).alias("recording_msid"),
        artist_msid.alias("artist_msid"),
        release_msid.alias("release_msid"),
    ).withColumn("_seconds", seconds)

    in_range = F.col("_seconds").between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND))
    status = (
        F.when(~F.col("_valid"), F.lit(STATUS_CORRUPT))
        .when(~src.rlike(_OBJECT_START), F.lit(STATUS_REJECTED))
        .when(F.col("user_name").isNull(), F.lit(STATUS_REJECTED))
        .when(F.col("_raw_time").isNull(), F.lit(STATUS_REJECTED))
        .when(F.col("_seconds").isNull() | ~in_range, F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_STAGED))
    )
    reason = (
        F.when(~F.col("_valid"), F.when(~F.is_valid_utf8(src), F.lit(REASON_UNDECODABLE))
               .when(src.rlike(_BLANK), F.lit(REASON_BLANK)).otherwise(F.lit(REASON_MALFORMED)))
        .when(~src.rlike(_OBJECT_START), F.lit(REASON_NOT_OBJECT))
        .when(F.col("user_name").isNull(), F.lit(REASON_NO_USER))
        .when(F.col("_raw_time").isNull(), F.lit(REASON_NO_TIME))
        .when(F.col("_seconds").isNull() | ~in_range, F.lit(REASON_BAD_TIME))
    )
    good = status == F.lit(STATUS_STAGED)
    listened_at = F.when(good, F.col("_seconds").cast("bigint"))
    result = F.struct(
        status.alias("status"),
        reason.alias("reason"),
        *[F.when(good, F.col(c)).alias(c) for c in ["user_name"]],
        listened_at.alias("listened_at"),
        *[F.when(good, F.col(c)).alias(c) for c in
          ["artist_name", "track_name", "release_name", "recording_msid", "artist_msid", "release_msid"]],
    )
    # The parses run once per line inside a one-element generator: Spark does
    # not push a later filter (say, on status) below a generator, and would
    # otherwise copy the parse expressions into that filter and run them twice.
    out = staged.select(*df.columns, F.inline(F.array(result)))
    return out.withColumn("listened_at_ts", epoch_to_utc_wall("listened_at"))


def with_keys(df: DataFrame) -> DataFrame:
    """Add track_key and listen_id to rows that carry the flattened fields."""
    return df.withColumn("track_key", track_key()).withColumn("listen_id", listen_id())
