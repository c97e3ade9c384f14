"""Which keys are in a set, told by a bit array of fixed size.

The set may grow with the data; the bit array doesn't, so it can be sent to every task. It never
misses a key of the set. It lets some others pass, more of them the larger the set, so what passes
must be settled by an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def sieve(keys: DataFrame, key: Column) -> Broadcast:
    """A bit array for the 64-bit hashes ``key``, of 8 MB at any size of the set."""
    spot = F.shiftrightunsigned(key, 64 - BITS) + 1
    part = keys.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    array = np.zeros(2**BITS // 8, np.uint8)
    for row in part.toLocalIterator():
        held = np.frombuffer(row["bits"], np.uint8)
        at = (row["part"] - 1) * len(held)
        array[at : at + len(held)] = held
    return keys.sparkSession.sparkContext.broadcast(array)


def passing(array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit hashes may be in the set."""
    spot = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (array[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1
