"""A small filter to spare rows a shuffle when few of them can find a partner in a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
PAGE = 1 << 15  # bits that one aggregate holds


def may_hold(ids: DataFrame, key: Column) -> Column:
    """False only where ``key`` is certainly not in the one column of ``ids``.

    The ids are hashed into a bitmap of 2 MB, whatever their number. With more
    than some millions of ids it lets more rows through; a join must follow in
    any case, so the result is the same and only the saving shrinks. The bitmap
    is a subquery of the query that uses it.
    """
    place = lambda of: F.shiftrightunsigned(F.xxhash64(of), 64 - BITS)
    pages = (
        ids.select(place(ids.columns[0]).alias("place"))
        .groupBy(F.shiftright("place", 15).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("place") % PAGE).alias("bits"))
        .agg(F.map_from_entries(F.collect_list(F.struct("page", "bits"))).alias("pages"))
    )
    empty = F.lit(bytes(PAGE // 8))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit((1 << BITS) // PAGE - 1).cast("long"))
    bitmap = pages.select(F.transform(numbers, lambda page: F.coalesce(F.try_element_at("pages", page), empty))).scalar()
    at = place(key)
    page = F.get(bitmap, F.shiftright(at, 15).cast("int"))
    byte = F.substring(page, (F.shiftright(at % PAGE, 3) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
