"""Hash segments of keys for parallel listing and export.

A key's segment is ``x mod n`` where ``x`` is the first 8 hex digits of the lower-case MD5 of
its UTF-8 bytes, read as an unsigned integer. The segment depends only on the key text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key) -> Column:
    """The unsigned 32-bit prefix of the key's MD5, as bigint."""
    k = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(k), 1, 8), 16, 10).cast("bigint")


def segment_of(key, n) -> Column:
    nn = F.lit(n) if isinstance(n, int) else n
    return F.pmod(key_hash(key), nn.cast("bigint")).cast("int")
