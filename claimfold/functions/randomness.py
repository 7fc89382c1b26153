"""Deterministic pseudorandom values derived from row keys.

``rand()`` depends on how rows are partitioned and can change when a task is retried. These
functions hash a seed with the row's key, so a row gets the same value in every run.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def random_sort_key(key_col: str, *seeds: int | str | Column) -> Column:
    """Return a pseudorandom 64-bit sort key. Distinct integer keys never collide."""
    literal_seeds = [F.lit(seed) for seed in seeds if not isinstance(seed, Column)]
    column_seeds = [seed for seed in seeds if isinstance(seed, Column)]
    return F.xxhash64(F.xxhash64(F.lit(0), *literal_seeds), *column_seeds, key_col)


def uniform(key_col: str, *seeds: int | str | Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(random_sort_key(key_col, *seeds), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def standard_normal(key_col: str, *seeds: int | str | Column) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key_col, *seeds, "radius")))
    return radius * F.cos(2 * math.pi * uniform(key_col, *seeds, "angle"))


def with_noise(column: str, noise_level: float, key_col: str, seed: int = 0) -> Column:
    """Multiply the column by ``1 + noise_level * z``, sampling a standard normal ``z`` per key."""
    return F.col(column) * (1 + noise_level * standard_normal(key_col, seed, column))
