"""Seeded, portable hashing.

``unit_hash(seed, key)`` reads the first 8 hexadecimal digits of
``md5(seed || ':' || key)`` as an integer.  The same number comes out of any
engine that has md5 (DuckDB: ``('0x' || substr(md5(...), 1, 8))::BIGINT``), of
any partitioning and of any cluster size, which makes splits, folds and
shuffles reproducible and testable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed: int | str, key) -> Column:
    """Integer in [0, 2^32) from the first 8 hex digits of md5('seed:key')."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_hash(seed: int | str, key) -> Column:
    """``hash32`` scaled to [0, 1)."""
    return hash32(seed, key) / F.lit(float(2 ** 32))


def bucket_hash(key, n_buckets: int, seed: int | str = "bucket") -> Column:
    """Stable bucket id in [0, n_buckets) for a categorical value; null stays null."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.when(key_col.isNull(), None).otherwise(F.pmod(hash32(seed, key_col), F.lit(n_buckets)).cast("int"))
