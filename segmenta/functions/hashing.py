"""Reproducible pseudo-random draws from an MD5 of a seed and a key.

``rand()`` and ``DataFrame.sample`` depend on how rows are split into
partitions; an MD5 of ``'<seed>:<key>'`` gives every row the same draw on any
cluster layout and in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_md5(seed: int | str, key: Column | str) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``'<seed>:<key>'``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def unit_fraction(hex_digest: Column | str) -> Column:
    """First eight hex digits of a digest as an unsigned integer divided by 2^32, in [0, 1)."""
    h = F.col(hex_digest) if isinstance(hex_digest, str) else hex_digest
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
