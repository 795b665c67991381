"""A small filter that tells which rows may be among many chosen ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 8 MB, whatever the number of keys.
BITS = 1 << 26


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit for each 64-bit key of a column.

    `may_hold` is true for every key that went in. With far more keys than bits it is true for all, which costs the
    caller time but no row.
    """
    place = F.pmod(F.col(column), F.lit(BITS)) + 1
    placed = keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    parts = placed.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in parts.collect():  # at most BITS bits
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each signed 64-bit key may have gone into the filter."""
    place = np.mod(keys, BITS)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
