"""A filter of fixed size that lets wanted keys pass, for use before a shuffle.

A join on a key shuffles both tables whole, even if few keys are wanted. The
wanted keys are first marked in a bitmap of bounded size, which every task of the
other table's scan gets. Rows whose bit is not set never leave their task. A few
others pass, so an exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap functions keep 32,768 bits in each bitmap, numbered from 1.
_BITMAP_BITS = 1 << 15
_BITS_PER_KEY = 16
# 16 MB in all. With many more keys more rows pass, and the result stays right.
_MOST_BITMAPS = 1 << 12


def keep_likely(rows: DataFrame, wanted: DataFrame, key: str, n_wanted: int) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none that is gets lost.

    ``n_wanted``, about how many keys are wanted, sets the size of the filter.
    NULL keys don't pass.
    """
    bitmaps = max(1, min(_MOST_BITMAPS, -(-n_wanted * _BITS_PER_KEY // _BITMAP_BITS)))
    # bitmap_bucket_number counts positions from 1.
    position = F.pmod(F.xxhash64(key), F.lit(bitmaps * _BITMAP_BITS)) + 1
    marked = (
        wanted.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(position).alias("_bitmap"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("_bits"))
    )
    bit = F.bitmap_bit_position(F.col("_position"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), F.pmod(bit, F.lit(8)).cast("int"))) != 0
    found = rows.where(F.col(key).isNotNull()).withColumn("_position", position)
    found = found.join(F.broadcast(marked), F.bitmap_bucket_number("_position") == F.col("_bitmap"))
    return found.where(is_set).select(*rows.columns)
