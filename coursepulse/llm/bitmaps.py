"""Fixed-size bitmaps of 64-bit keys, to drop most unmatched rows before a join.

The bitmap has ``2**24`` bits (2 MB) however many keys it holds, so it can be
sent to every task. A set bit means "perhaps"; the join that follows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 24


def bitmap_of(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of well-spread 64-bit integers."""
    slots = keys.select(F.shiftrightunsigned(column, 64 - _BITS).alias("slot"))
    words = slots.groupBy(F.expr("shiftright(slot, 5)").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 32 AS INT)))").alias("value"))
    out = np.zeros(1 << (_BITS - 5), np.uint32)
    found = words.toArrow()
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out


def held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (uint64) may be in the bitmap."""
    slot = (keys >> np.uint64(64 - _BITS)).astype(np.int64)
    return (bitmap[slot >> 5] >> (slot & 31).astype(np.uint32) & np.uint32(1)) > 0
