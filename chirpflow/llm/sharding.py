"""Even shards from a consistent-hash ring with bounded loads.

Every key has a place on a ring of ``CELLS`` cells, and every shard owns many
virtual nodes on it. A key goes to the next virtual node clockwise; where that
shard is full, the key continues clockwise to the next shard with room. The
capacities add up to the number of rows, so shard sizes differ by one row at
most, and adding a shard leaves most rows where they were.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS


def ring_nodes(shards: int, nodes_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's nodes never depend on the others."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=2).digest(), "big"), shard)
        for shard in range(shards)
        for node in range(nodes_per_shard)
    )


def place_cells(
    counts: dict[int, int], shards: int, nodes_per_shard: int
) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first rank, end rank, shard, first slot).

    At most ``CELLS + shards`` entries come back, since a cell is split only
    where a shard fills up.
    """
    nodes = ring_nodes(shards, nodes_per_shard)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    placed = []
    for cell in sorted(counts):
        start, at = 0, bisect_left(nodes, (cell, -1))
        while start < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            taken = min(counts[cell] - start, room[shard] - used[shard])
            if taken:
                placed.append((cell, start, start + taken, shard, used[shard]))
                used[shard] += taken
                start += taken
            at += 1
    return placed


def assign_shards(
    spark: SparkSession, rows: DataFrame, key: str, shards: int, nodes_per_shard: int = 512
) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to every row.

    Only counts per ring cell (65,536 at most) reach the driver. Within a cell
    rows are numbered by key, then by the other columns' hash, so repeated and
    null keys are placed too, next to each other. An empty table stays empty.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    cell = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - CELL_BITS).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell).count().collect()}
    placed = spark.createDataFrame(
        place_cells(counts, shards, nodes_per_shard),
        "`_cell` int, `_from` long, `_to` long, shard int, `_slot` long",
    )
    order = Window.partitionBy("_ring").orderBy(F.col(key), F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    ranked = rows.withColumn("_ring", cell).withColumn("_rank", F.row_number().over(order) - 1)
    inside = (
        (F.col("_ring") == F.col("_cell"))
        & (F.col("_rank") >= F.col("_from"))
        & (F.col("_rank") < F.col("_to"))
    )
    return (
        ranked.join(F.broadcast(placed), inside)
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
        .drop("_ring", "_rank", "_cell", "_from", "_to", "_slot")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Deal all documents to equally long shards for parallel training readers."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(spark, docs, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
