"""Deterministic pseudo-random values derived from a row's ID columns and a seed.

Unlike `rand()`, they are stable across repartitioning, task retries and changes to other rows. The
`salt` keeps values used for different decisions about the same row independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DOUBLE_PRECISION_BITS = 53


def shuffle_key(salt: str, seed: int, *id_cols: Column | str) -> Column:
    """Return a 64-bit hash to use as a random sort key. Distinct 64-bit IDs never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *id_cols)


def uniform(salt: str, seed: int, *id_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(
        shuffle_key(salt, seed, *id_cols), 64 - DOUBLE_PRECISION_BITS
    )
    return bits / float(2**DOUBLE_PRECISION_BITS)
