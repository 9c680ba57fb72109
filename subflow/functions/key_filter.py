"""A filter of fixed size for rows whose key may be in a large list of keys.

A join with a list too large to broadcast shuffles every row of the other table. Most rows of a large
table have no partner, though: this Bloom filter, a broadcast table of 64-bit blocks, removes nearly all
of them in the scan, and only the rest reach the join. It never loses a row with a partner. With more
keys than it is made for, more rows pass; it never grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many blocks, some 30 MB as a broadcast table.
BLOCKS = 1 << 20


def _with_blocks(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> tuple[DataFrame, Column]:
    """Rows joined to the filter of the keys, and whether a row passes it."""
    key = F.xxhash64(*columns)
    block = F.pmod(key, F.lit(BLOCKS)).cast("int")
    pieces = [F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (24, 30, 36, 42)]
    bits = reduce(lambda a, b: a.bitwiseOR(b), [F.call_function("shiftleft", F.lit(1).cast("long"), piece) for piece in pieces])
    held = keys.select(block.alias("_block"), bits.alias("_bits")).groupBy("_block").agg(F.bit_or("_bits").alias("_held"))
    met = rows.withColumns({"_block": block, "_bits": bits}).join(F.broadcast(held), "_block", how)
    return met, F.col("_held").bitwiseAND(F.col("_bits")) == F.col("_bits")


def where_key_may_be_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key is, or by a rare chance may be, one of the keys."""
    met, passes = _with_blocks(rows, keys, columns, "inner")
    return met.where(passes).select(*rows.columns)


def where_key_is_surely_not_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """All rows that :func:`where_key_may_be_in` leaves out."""
    met, passes = _with_blocks(rows, keys, columns, "left")
    return met.where(~F.coalesce(passes, F.lit(False))).select(*rows.columns)
