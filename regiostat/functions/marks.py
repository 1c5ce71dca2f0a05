"""Marks that tell which rows may have a wanted hash, so that the others need no join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bitmaps that mark hashes, and the bits of one, as ``bitmap_construct_agg`` makes them: 4 MB in all, for any number of hashes.
BITMAPS, BITMAP_BITS = 1024, 32_768


def may_be_among(own: Column, wanted: DataFrame) -> Column:
    """Whether a row's hash ``own`` may be in the one column of ``wanted``: true for all that are, and for few others.

    Every wanted hash sets one bit.  With so many that most bits are set, more rows pass.
    """
    def place(x: Column) -> tuple[Column, Column]:
        at = F.pmod(x, F.lit(BITMAPS * BITMAP_BITS))
        return F.floor(at / BITMAP_BITS).cast("int"), at % BITMAP_BITS

    number, bit = place(F.col(wanted.columns[0]))
    # A row without a bit for each bitmap, so that none is missing.
    every = wanted.sparkSession.range(BITMAPS).select(F.col("id").cast("int").alias("number"), F.lit(None).cast("bigint").alias("bit"))
    bitmaps = wanted.select(number.alias("number"), bit.alias("bit")).union(every).groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = bitmaps.agg(F.sort_array(F.collect_list(F.struct("number", "bits")))["bits"].alias("marks")).scalar()
    number, bit = place(own)
    byte = F.conv(F.hex(F.substring(F.get(marks, number), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (bit % 8).cast("int")) == 1
