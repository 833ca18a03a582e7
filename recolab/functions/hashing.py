"""Seeded, partition-independent pseudo-random numbers.

``rand(seed)`` depends on how rows are partitioned, so a re-run on another
cluster shape would draw differently.  Hashing the seed together with the
row's own key gives the same draw wherever the row lands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A non-negative 63-bit hash of ``seed`` and the given columns."""
    args = [F.lit(int(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*args).bitwiseAND(F.lit(_MASK))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *cols) / F.lit(float(2**63))
