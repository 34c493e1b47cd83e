"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the quarter of the keys that no classifier may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def stratified_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` keys of each label, as columns (key, label).

    Keys are dealt to ``per_label`` bins by hash and each bin keeps its smallest
    hash, so the choice is repeatable, spread evenly and combined before the
    shuffle: a label that holds most rows costs no more than a rare one.
    Rows with a null key or label are never chosen.
    """
    mixed = F.xxhash64(F.col(key))
    return (
        rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(label), F.pmod(mixed, F.lit(per_label)).alias("bin"))
        .agg(F.min(F.struct(F.xxhash64(F.col(key), F.lit(1)).alias("h"), F.col(key))).alias("pick"))
        .select(F.col(f"pick.{key}").alias(key), label)
    )
