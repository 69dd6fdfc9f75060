"""A blocked Bloom filter as a table: rows that can't be in a list are dropped before they are shuffled.

Every member of the list sets four bits in one 64-bit block. A row whose bits are not all set in its
block is not in the list; the others may be, which a join with the list then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Members that share a block on average, and the most blocks that a filter may have: 2**20 rows of two numbers,
#: which bounds what is broadcast. With more members than fit, more rows pass.
MEMBERS_PER_BLOCK, MOST_BLOCKS = 4, 1 << 20


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block")


def _bits(key: str) -> Column:
    """The four bits that a key sets in its block."""
    h = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(4):
        # the number of places to shift by is a column, which only the SQL function takes
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return bits


def possible_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is among those of ``members``, and a few others."""
    blocks = min(MOST_BLOCKS, max(1, -(-members.count() // MEMBERS_PER_BLOCK)))
    filled = cut_lineage(members.groupBy(_block(key, blocks)).agg(F.bit_or(_bits(key)).alias("_bits")), "bloom")
    found = df.withColumn("_block", _block(key, blocks)).join(F.broadcast(filled), "_block")
    return found.filter(F.col("_bits").bitwiseAND(_bits(key)) == _bits(key)).select(df.columns)
