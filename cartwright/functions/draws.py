"""Repeatable pseudo-random draws from a seed and a row key.

A draw depends only on the seed and the key, never on partitioning, task
order or retries, so a re-run or a retried task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(seed: str, key: Column) -> Column:
    """A 60-bit integer: the first 15 hex digits of md5(seed + ':' + key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_draw(seed: str, key: Column) -> Column:
    """A repeatable draw in [0, 1) from the seed and key."""
    return hash_draw(seed, key).cast("double") / F.lit(float(1 << 60))
