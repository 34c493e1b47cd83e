"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to whole numbers and everything after that is exact. The
vectors are packed into chunks once. Within a chunk, each part position is
sorted along a Hilbert curve and cut into flat blocks with their bounding boxes
and sums. In every round the distances from an entry to a block's box rule out
most entries: if one is left the block's sum goes to it as a whole, otherwise
only the entries left are compared with the block's parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from chirpflow.llm.components import saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors packed together, and parts in a block.
CHUNK, BLOCK = 8192, 64
#: Components that take part in the Hilbert order, and bits of its keys.
AXES, KEY_BITS = 16, 62


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (whole numbers, one row each) on a Hilbert curve through their bounding box."""
    points = points[:, :AXES] - points[:, :AXES].min(axis=0)
    axes = points.shape[1]
    bits = max(1, min(16, KEY_BITS // axes))
    cells = (points * (2**bits - 1) // max(1, int(points.max()))).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in cells:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (cells[0] ^ axis) & low)
            axis ^= swapped
            cells[0] ^= np.where(turned, low, swapped)
    for one, two in zip(cells, cells[1:]):
        two ^= one
    flips = np.zeros(len(points), dtype=np.int64)
    for bit in range(1, bits):
        flips ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= flips
    keys = np.zeros(len(points), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in cells:
            keys = keys << 1 | axis >> bit & 1
    return keys


@dataclass
class Blocks:
    """The parts at one position of a chunk's vectors, in Hilbert order, with what is known of each block."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = np.argsort(hilbert_keys(points), kind="stable")
        points = points[order]
        starts = np.arange(0, len(points), BLOCK)
        box = (f.reduceat(points, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        return cls(order.astype(np.int64), points, *box)

    @classmethod
    def unpacked(cls, stored: list[bytes], width: int) -> Blocks:
        order, *rest = (np.frombuffer(s, dtype="<i8") if k != 1 else np.frombuffer(s, "<i4") for k, s in enumerate(stored))
        return cls(order, *(x.astype(np.int64).reshape(-1, width) for x in rest))

    def packed(self) -> list[bytes]:
        parts = (self.order, self.points.astype("<i4"), self.low, self.high, self.total)
        return [p.tobytes() for p in parts]

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray | None]]:
        """For each block: its first and last place, the entries left for it, and which of these each part is nearest to.

        The last is None if only one entry is left. Equal distances go to the first entry.
        """
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        near = least <= most.min(axis=1)[:, None]
        for block, start in enumerate(range(0, len(self.points), BLOCK)):
            left, end = np.flatnonzero(near[block]), min(start + BLOCK, len(self.points))
            chosen = None
            if len(left) > 1:
                apart = self.points[start:end, None] - entries[left]
                chosen = np.einsum("pew,pew->pe", apart, apart).argmin(axis=1)
            yield start, end, left, chosen

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts are nearest to each entry, and their sum."""
        counts, totals = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
        for block, (start, end, left, chosen) in enumerate(self.nearest(entries)):
            if chosen is None:
                counts[left] += end - start
                totals[left] += self.total[block]
            else:
                mine = (chosen == np.arange(len(left))[:, None]).astype(np.int64)
                counts[left] += mine.sum(axis=1)
                totals[left] += mine @ self.points[start:end]
        return counts, totals

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector's part and its squared distance, in the chunk's own order."""
        codes = np.empty(len(self.points), dtype=np.int64)
        for start, end, left, chosen in self.nearest(entries):
            codes[start:end] = left[0] if chosen is None else left[chosen]
        errors = ((self.points - entries[codes]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return codes[back], errors[back]


def _whole(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """Scaled whole numbers, as (vector, part, component); zeros fill up the last part."""
    bound = isqrt((1 << 60) // max(1, vectors.shape[1]))
    numbers = np.clip(np.floor(vectors.astype(np.float64) * scale), -min(bound, 2**31 - 1), min(bound, 2**31 - 1))
    filled = np.pad(numbers.astype(np.int64), ((0, 0), (0, -vectors.shape[1] % parts)))
    return filled.reshape(len(vectors), parts, filled.shape[1] // parts)


def _each_chunk(chunks: DataFrame, schema: StructType, task: Callable) -> DataFrame:
    """Apply ``task`` to the iterator of a task's chunks, each a pair of its row and its blocks by part position."""

    def opened(row: pa.RecordBatch) -> tuple[pa.RecordBatch, list[Blocks]]:
        width = row.column(2)[0].as_py()
        return row, [Blocks.unpacked(stored, width) for stored in row.column(3)[0].as_py()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(opened(batch.slice(i, 1)) for batch in batches for i in range(batch.num_rows))

    return chunks.mapInArrow(run, schema)


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of each vector, and the codebooks as (part, entry, component).

    ``vectors`` has vec_id, embedding and label. A code has two hex digits for
    each part. Codebooks start from the vectors with the smallest ids and settle
    over ``rounds``; an entry that no part is nearest to stays. Vectors that are null, empty or
    hold null or non-finite components are left out, as are those of another
    length than the vector with the smallest id. Scaled components are held within
    bounds for which squared distances fit 64 bits (about 2**27 for 64 components).
    Repeated rows all come back. No rows give no rows and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds 1 to 256 entries")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(sound & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    length = len(first[0][0]) if first else parts
    kept = kept.where(F.size("embedding") == length)
    start = np.array([row[0] for row in first if len(row[0]) == length], dtype=np.float64).reshape(-1, length)
    books = _whole(start, scale, parts).transpose(1, 0, 2)
    width = books.shape[2]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                numbers = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, length)
                whole = _whole(numbers, scale, parts)
                blocks = [Blocks.of(whole[:, k]).packed() for k in range(parts)]
                one = [pa.ListArray.from_arrays([0, part.num_rows], part.column(k)) for k in (0, 1)]
                columns = [*one, pa.array([width], pa.int32()), pa.array([blocks], pa.list_(pa.list_(pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_ids", "labels", "width", "blocks"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    stored = f"vec_ids array<{types['vec_id']}>, labels array<{types['label']}>, width int, blocks array<array<binary>>"
    chunks = saved(spark, kept.mapInArrow(pack, stored))

    cells = StructType([StructField("cell", IntegerType()), StructField("total", LongType())])
    for _ in range(rounds if first else 0):

        def add_up(found: Iterator, books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            # One column more than a part has components: the number of parts.
            totals = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
            for _, blocks in found:
                for part, (own, book) in enumerate(zip(blocks, books)):
                    counts, sums = own.sums(book)
                    totals[part, :, 0] += counts
                    totals[part, :, 1:] += sums
            flat = totals.ravel()
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(flat[used])], names=cells.names)

        gathered = _each_chunk(chunks, cells, add_up).groupBy("cell").agg(F.sum(F.col("total").cast(DecimalType(38, 0))))
        totals = np.zeros(books.shape[0] * books.shape[1] * (width + 1), dtype=object)
        for cell, total in gathered.collect():
            totals[cell] = int(total)
        totals = totals.reshape(*books.shape[:2], width + 1)
        counts = np.maximum(totals[:, :, :1], 1)
        books = np.where(totals[:, :, :1] > 0, totals[:, :, 1:] // counts, books).astype(np.int64)

    coded = StructType(
        [*kept.schema.fields[:2], StructField("code", StringType()), StructField("error", LongType())]
    )

    def encode(found: Iterator) -> Iterator[pa.RecordBatch]:
        for row, blocks in found:
            codes, errors = zip(*(own.codes(book) for own, book in zip(blocks, books)))
            digits = np.stack(codes, axis=1).astype(np.uint8)
            columns = [
                row.column(0).flatten(),
                row.column(1).flatten(),
                pa.array([line.tobytes().hex() for line in digits]),
                pa.array(np.sum(errors, axis=0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=coded.names)

    return _each_chunk(chunks, coded, encode), books


def restored(code: Column, books: np.ndarray, scale: int = SCALE) -> Column:
    """The vector that a code stands for: the middle of its entries' cells, part after part."""
    table = F.lit([[[(int(x) + 0.5) / scale for x in entry] for entry in book] for book in books])
    numbers = F.transform(
        F.sequence(F.lit(0), F.lit(len(books) - 1)),
        lambda part: F.get(F.get(table, part), F.conv(F.substring(code, part * 2 + 1, F.lit(2)), 16, 10).cast("int")),
    )
    return F.flatten(numbers)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors, the total error of their label and a digest of the codebooks."""
    coded, books = compress_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = saved(spark, coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")
    )
