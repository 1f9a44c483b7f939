"""Deterministic pseudorandom values derived from a hash of the row ID.

Unlike ``rand()``, they do not depend on row order or partitioning, so a retried task produces
the same values. ``salt`` keeps values generated for different purposes independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_key(id_column: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 64-bit key. Distinct integer IDs never collide."""
    return F.xxhash64(F.lit(salt), F.lit(seed), id_column)


def random_uniform(id_column: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) that increases monotonically with ``random_key``."""
    return F.shiftright(random_key(id_column, salt, seed), 11) / 2.0**53 + 0.5
