"""Deterministic pseudo-random values derived from a row's key.

``rand()`` depends on the partitioning and can change when a task is retried. A seeded hash of
the key is stable in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def hash_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a uniform value in [0, 1). Different salts or seeds give independent values."""
    key_hash = xxhash64(lit(salt), lit(seed), key)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
