"""Python steps over texts that hold only a few megabytes of them as objects at a time."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

#: Bytes of text handled together.
BYTES = 4_000_000


def slices(batch: pa.RecordBatch, texts: list[str], size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch wherever about ``size`` bytes have gathered in the columns ``texts``."""
    lengths = sum(
        pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts
    )
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give freed memory back to the system. Workers outlive their tasks and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except AttributeError:  # only the GNU C library has it
        return


def map_slices(
    rows: DataFrame,
    texts: list[str],
    compute: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str | StructType,
    size: int = BYTES,
) -> DataFrame:
    """``mapInArrow`` over slices of bounded text; ``compute`` turns each into rows of ``schema``."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, texts, size):
                out = compute(part)
                if out is not None:
                    yield out
        release_memory()

    return rows.mapInArrow(mapped, schema)


def with_columns(
    rows: DataFrame, texts: list[str], compute: Callable[..., list[pa.Array]], added: str, size: int = BYTES
) -> DataFrame:
    """Add the columns ``added`` (a schema), which ``compute`` makes from the values of the columns ``texts``.

    Columns that have one of the new names are replaced.
    """
    new = rows.sparkSession.createDataFrame([], added).schema
    old = [f for f in rows.schema.fields if f.name not in new.names]
    schema = StructType([*old, *new.fields])

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        made = compute(*(part.column(c).to_pylist() for c in texts))
        return pa.RecordBatch.from_arrays([*(part.column(f.name) for f in old), *made], names=schema.names)

    sized = [c for c in texts if isinstance(rows.schema[c].dataType, StringType)]
    return map_slices(rows, sized, judge, schema, size)
