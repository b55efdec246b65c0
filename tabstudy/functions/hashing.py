"""Repeatable hash buckets for splits and folds.

A row's side of a split, or its fold, depends only on its key and a seed text,
never on partitioning or row order, so every copy of a record lands in the same
place and a rerun reproduces the same sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(key: Column | str, seed: str) -> Column:
    """First 8 hex digits of md5(seed || key as text), as a number 0..2^32-1."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(seed), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column | str, seed: str, modulo: int) -> Column:
    """The key's bucket, 0 to modulo - 1."""
    return F.pmod(hash32(key, seed), F.lit(modulo))
