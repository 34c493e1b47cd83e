"""Column expressions over long arrays whose cost grows with their length only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where it is used within lambda functions."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of whole numbers, all up to it merged, as in a running sum.

    Appending copies an array, so this goes by blocks and then over the blocks' last results.
    """

    def scan(items: Column) -> Column:
        last = lambda done: F.get(done, F.size(done) - 1)
        step = lambda done, x: F.array_append(done, F.when(F.size(done) > 0, merge(last(done), x)).otherwise(x))
        return F.aggregate(items, F.array().cast("array<int>"), step)

    def joined(blocks: Column) -> Column:
        ends = scan(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        shifted = lambda ends: F.transform(
            blocks,
            lambda block, i: F.when(i == 0, block).otherwise(F.transform(block, lambda x: merge(F.get(ends, i - 1), x))),
        )
        return F.flatten(bound(ends, shifted))

    def by_blocks(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.ceil(F.size(items) / BLOCK).cast("int") - 1)
        return bound(F.transform(numbers, lambda i: scan(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))), joined)

    return bound(values, lambda v: F.when(F.size(v) > BLOCK, by_blocks(v)).otherwise(scan(v)))
