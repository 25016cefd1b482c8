"""Content-hash keys of tracks and listens.

Both keys are the lowercase hex SHA-256 of UTF-8 text made by joining parts
with a vertical bar, each NULL part written as the empty string. Nothing is
trimmed, case-folded or escaped, so a '|' inside a value can make two
different tuples share a key; the source file is not hashed, so equal events
in different files share a listen id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TRACK_ATTRIBUTES

KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_hash(*parts: str | Column) -> Column:
    """SHA-256 hex of the parts joined by '|', NULL parts as ''.

    concat_ws would skip a NULL together with its separator, so each part is
    coalesced first.
    """
    joined = F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
    return F.sha2(joined, 256)


def track_key(*attributes: str | Column) -> Column:
    """Track key over the six attributes, in their fixed order."""
    cols = attributes or tuple(TRACK_ATTRIBUTES)
    return content_hash(*cols)


def listen_id(user_name: str | Column = "user_name", listened_at: str | Column = "listened_at",
              track_key_col: str | Column = "track_key") -> Column:
    """Listen id over user, epoch seconds in decimal digits and track key."""
    return content_hash(user_name, _col(listened_at).cast("bigint").cast("string"), track_key_col)
