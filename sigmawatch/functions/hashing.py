"""Reproducible hashing that does not depend on partitioning.

``H(parts...)`` is the first 15 hexadecimal digits of the MD5 digest of the
decimal parts joined by ':', read as a non-negative 60-bit integer.  Spark's
``rand`` changes with the partition layout; this hash gives the same draws
however the work is split, and other engines can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_parts(*parts) -> Column:
    """H of the given parts (Columns or plain values) as a BIGINT column."""
    joined = F.concat_ws(":", *[F.coalesce(_text(p), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")
