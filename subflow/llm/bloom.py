"""A blocked Bloom filter: one 64-bit block per key, four bits in it, never over a fixed size.

A key in the filter is always found. With more keys than the size allows for, more other keys pass
as well; an exact join behind the filter removes them, so results never depend on its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB of blocks at most.
MAX_BLOCKS = 1 << 20
_SHIFTS = (24, 30, 36, 42)


def build(keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """Blocks with the bits of all 64-bit keys of a column, merged in Spark; nulls are passed over."""
    keys = keys.where(F.col(key).isNotNull())
    blocks = min(max_blocks, 1 << (keys.count() // 4).bit_length())
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned({key}, {s}) & 63 as int))" for s in _SHIFTS)
    rows = keys.select((F.col(key).bitwiseAND(F.lit(blocks - 1))).cast("int").alias("block"), F.expr(bits).alias("bits"))
    merged = rows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(blocks, np.uint64)
    held[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return held


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter."""
    keys = keys.view(np.uint64)
    bits = np.zeros(len(keys), np.uint64)
    for shift in _SHIFTS:
        bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return blocks[(keys & np.uint64(len(blocks) - 1)).astype(np.int64)] & bits == bits
