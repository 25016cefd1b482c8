"""A plain-Python statement of how one export line is classified and keyed, for brute-force tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import re

_DECIMAL_TEXT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_MIN_SECOND = -62135596800
_MAX_SECOND = 253402300799


def _seconds(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        d = decimal.Decimal(value)
    elif isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return None
        d = decimal.Decimal(repr(value))
    elif isinstance(value, str):
        if not _DECIMAL_TEXT.fullmatch(value):
            return None
        d = decimal.Decimal(value)
    else:
        return None
    s = int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    return s if _MIN_SECOND <= s <= _MAX_SECOND else None


def classify(line: str):
    """(status, reason, fields) of a line; fields only for staged lines."""
    try:
        value = json.loads(line)
    except ValueError:
        return "corrupt", ("blank_line" if line.strip() == "" else "malformed_json"), None
    if not isinstance(value, dict):
        return "rejected", "not_object", None
    if value.get("user_name") is None:
        return "rejected", "no_user", None
    if value.get("listened_at") is None:
        return "rejected", "no_time", None
    seconds = _seconds(value["listened_at"])
    if seconds is None:
        return "rejected", "bad_time", None
    return "staged", None, {"value": value, "seconds": seconds}


def _compact(v) -> str:
    """Compact JSON text of a parsed value: no spaces, numbers in their shortest form, strings unescaped where allowed."""
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _text(v):
    """A field as the loader keeps it: strings as decoded, other values as their compact JSON text."""
    if v is None or isinstance(v, str):
        return v
    return _compact(v)


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def attributes(fields) -> tuple:
    """recording_msid, artist_msid, release_msid, artist_name, track_name, release_name of a staged line."""
    v = fields["value"]
    meta = v.get("track_metadata")
    top = v.get("recording_msid")
    recording = _text(top) if top is not None else _text(_get(meta, "additional_info", "recording_msid"))
    return (recording, _text(_get(meta, "additional_info", "artist_msid")),
            _text(_get(meta, "additional_info", "release_msid")), _text(_get(meta, "artist_name")),
            _text(_get(meta, "track_name")), _text(_get(meta, "release_name")))


def user(fields):
    return _text(fields["value"]["user_name"])


def keys(fields) -> tuple[str, str]:
    """(track_key, listen_id) of a staged line."""
    track = hashlib.sha256("|".join(p or "" for p in attributes(fields)).encode("utf-8")).hexdigest()
    listen = hashlib.sha256(f"{user(fields)}|{fields['seconds']}|{track}".encode("utf-8")).hexdigest()
    return track, listen


def utc_wall(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
