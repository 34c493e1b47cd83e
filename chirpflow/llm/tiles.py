"""Comparing all members of a group in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, keys: list[str], member: str, tile: int) -> DataFrame:
    """Deal each group to blocks of about ``tile`` members and pair up the blocks.

    Every member comes back once per block of its group, with ``block`` (its
    own), ``row_block`` and ``column_block``. Grouping by the keys and these two
    brings any two members together in one bounded group; a group that fits
    into one tile is not repeated.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
    return (
        rows.join(sizes, keys)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("row_block", F.least("block", "met"))
        .withColumn("column_block", F.greatest("block", "met"))
        .drop("met", "blocks")
    )
