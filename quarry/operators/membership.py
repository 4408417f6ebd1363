"""Keep the rows whose key is in another table, moving few of the others.

The other table's keys become a bitmap: every key sets the bit that its hash
names. Spark adds the bitmap up in pieces, and its size is fixed by the number of
bits, whatever the number of keys, so it can go to every task. Rows whose bit is
not set are left out before anything is shuffled; an exact semi join drops the few
others that share a bit with a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
PIECE_BITS = 8 * 4096  # of one bitmap that Spark builds


def hashed_place(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def key_bitmap(keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The set bits of all keys in pieces: piece, bitmap."""
    place = hashed_place(F.col(key), bits)
    pieces = keys.filter(F.col(key).isNotNull()).groupBy(F.floor(place / PIECE_BITS).alias("piece"))
    return pieces.agg(F.bitmap_construct_agg(place % PIECE_BITS).alias("bitmap"))


def maybe_in(rows: DataFrame, key: str, bitmap: DataFrame, bits: int = BITS) -> DataFrame:
    """Rows whose key may be in the bitmap: all that are, and a few others."""
    place = hashed_place(F.col(key), bits)
    of = rows.withColumns({"_piece": F.floor(place / PIECE_BITS), "_bit": (place % PIECE_BITS).cast("int")})
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.expr("_bit div 8 + 1"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.col("_bit") % 8) == 1
    met = of.join(F.broadcast(bitmap.withColumnRenamed("piece", "_piece")), "_piece")
    return met.filter(is_set).drop("_piece", "_bit", "bitmap")


def keep_members(rows: DataFrame, keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The rows whose key is in ``keys``; null keys are in no table. Repeated keys don't repeat rows."""
    return maybe_in(rows, key, key_bitmap(keys, key, bits), bits).join(keys.select(key), key, "left_semi").select(*rows.columns)
