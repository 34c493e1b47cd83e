"""Removal of repeated passages, found by the ranks of strings of fixed length.

A rank is a hash that stands for the string of some length at a position. Each
task computes the ranks of its own texts, and Spark compares those of all
documents.

Comparing every position would move many times the text. So each string of
threshold length is represented by an anchor, the short string inside it with
the smallest rank. Equal strings have equal anchors, and neighbouring strings
mostly share theirs: such a stretch of strings is one row. Single strings are
compared only where stretches with the same anchor differ, which is where
repeated passages begin and end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.llm.components import saved
from chirpflow.llm.slices import map_slices

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
RANKED = "rank long, string long, doc long, known boolean"


def string_ranks(data: bytes, length: int) -> np.ndarray:
    """A 64-bit rank for the string of ``length`` bytes at every position that has one."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    doubled = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) * MIX
    rank, size, done = np.zeros(count, dtype=np.uint64), 1, 0
    while size <= length:
        doubled ^= doubled >> np.uint64(29)
        if length & size:
            rank = (rank ^ doubled[done : done + count]) * MIX
            rank ^= rank >> np.uint64(32)
            done += size
        doubled = doubled[:-size] * MIX + doubled[size:]
        size *= 2
    return rank.view(np.int64)


class Stretches:
    """The strings of ``threshold`` bytes in a text, in stretches that share an anchor.

    ``first`` and ``last`` are the starts of a stretch's outer strings,
    ``anchor`` is the rank of its anchor and ``whole`` that of all its bytes.
    """

    def __init__(self, data: bytes, threshold: int):
        self.strings = string_ranks(data, threshold)
        short = -(-threshold // 2)
        ranks = string_ranks(data, short)
        count = len(self.strings)
        # Rank above, position below: the least is the leftmost of the smallest ranks.
        least = ranks.view(np.uint64) >> HALF << HALF | np.arange(len(ranks), dtype=np.uint64)
        seen, width = 1, threshold - short + 1
        while seen < width and count:
            step = min(seen, width - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        at = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edges = np.flatnonzero(np.diff(at)) + 1
        self.first = np.concatenate([[0], edges])[: count or 0].astype(np.int64)
        self.last = np.concatenate([edges, [count]])[: len(self.first)].astype(np.int64) - 1
        self.anchor = ranks[at[self.first]]
        # The outer strings overlap or touch, so together they cover the stretch.
        one, two = (self.strings[x].view(np.uint64) for x in (self.first, self.last))
        mixed = (one + (self.last - self.first).astype(np.uint64)) * MIX
        mixed = ((mixed ^ mixed >> HALF) + two) * MIX
        self.whole = (mixed ^ mixed >> HALF).view(np.int64)

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """Where the strings of the chosen stretches start."""
        change = np.zeros(len(self.strings) + 1, dtype=np.int8)
        change[self.first[chosen]] += 1
        change[self.last[chosen] + 1] -= 1
        return np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))


def _ranked(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch | None:
    """Rows of (rank, string, doc, known) for the distinct strings of some documents.

    Where several of the documents hold a string, only the smallest has to be
    compared with others. The rest are ``known`` to repeat it and get a rank of
    their own, so copies do not pile up under one rank.
    """
    if not found:
        return None
    doc = np.repeat(np.array([d for d, _, _ in found], dtype=np.int64), [len(r) for _, r, _ in found])
    rank, string = (np.concatenate(x) for x in list(zip(*found))[1:])
    order = np.lexsort((doc, string))
    doc, rank, string = doc[order], rank[order], string[order]
    again = np.concatenate([[False], string[1:] == string[:-1]])[: len(string)]
    fresh = ~again | np.concatenate([[True], doc[1:] != doc[:-1]])[: len(doc)]
    least = doc[np.maximum.accumulate(np.where(again, 0, np.arange(len(doc))))]
    known = doc > least
    own = (string.view(np.uint64) ^ doc.view(np.uint64) * MIX) * MIX
    rank = np.where(known, own.view(np.int64), rank)
    return pa.RecordBatch.from_arrays([pa.array(x[fresh]) for x in (rank, string, doc, known)], names=["rank", "string", "doc", "known"])


def _compared(ranked: DataFrame) -> DataFrame:
    """Add ``again``, whether a smaller doc holds the string, and ``open``, whether it must be looked into.

    A string is open if no smaller doc holds it whole, but another document has
    a different string of the same rank.
    """
    group = Window.partitionBy("rank").orderBy("string")
    same = group.rangeBetween(Window.currentRow, Window.currentRow)
    every = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    differ = lambda c: F.min(c).over(every) < F.max(c).over(every)
    again = F.col("known") | (F.min("doc").over(same) < F.col("doc"))
    return ranked.select("doc", "string", again.alias("again"), (~again & differ("string") & differ("doc")).alias("open"))


def _strings(test: str) -> Column:
    return F.collect_list(F.when(F.col(test), F.col("string"))).alias(test)


def _rank_stretches(threshold: int) -> Callable[[pa.RecordBatch], pa.RecordBatch | None]:
    def ranked(docs: pa.RecordBatch) -> pa.RecordBatch | None:
        found = []
        for doc, text in zip(docs.column("doc").to_pylist(), docs.column("text")):
            parts = Stretches(text.as_py(), threshold)
            found.append((doc, parts.anchor, parts.whole))
        return _ranked(found)

    return ranked


def _rank_strings(threshold: int) -> Callable[[pa.RecordBatch], pa.RecordBatch | None]:
    def ranked(docs: pa.RecordBatch) -> pa.RecordBatch | None:
        found = []
        for doc, text, stretches in zip(docs.column("doc").to_pylist(), docs.column("text"), _arrays(docs.column("open"))):
            if len(stretches):
                parts = Stretches(text.as_py(), threshold)
                strings = parts.strings[parts.starts(np.isin(parts.whole, stretches))]
                found.append((doc, strings, strings))
        return _ranked(found)

    return ranked


def _arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    for item in lists:
        yield np.zeros(0, dtype=np.int64) if item.values is None else item.values.to_numpy()


def _cut(threshold: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def cut(docs: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        marks = zip(*(_arrays(docs.column(c)) for c in ("again", "open", "strings")))
        for text, (again, stretches, strings) in zip(docs.column("text"), marks):
            data = text.as_py()
            if not len(again) and not len(strings):
                rows.append((len(data), 0, 0, data))
                continue
            parts = Stretches(data, threshold)
            at = parts.starts(np.isin(parts.whole, again))
            if len(strings):
                single = parts.starts(np.isin(parts.whole, stretches))
                at = np.union1d(at, single[np.isin(parts.strings[single], strings)])
            change = np.zeros(len(data) + 1, dtype=np.int64)
            change[at] += 1
            change[at + threshold] -= 1
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        counts = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
        return pa.RecordBatch.from_arrays(
            [docs.column("doc"), *counts, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )

    return cut


def remove_repeats(spark: SparkSession, docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Drop every byte covered by a ``threshold``-byte string that also starts in a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans and ``kept`` (binary, as cuts may
    fall inside a character). ``docs`` has doc_id (a whole number) and text.
    Texts are judged as they came in, as UTF-8; null counts as empty, and texts
    shorter than the threshold stay whole. Rows with the same doc_id never
    repeat each other, and a row without one stays whole. No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ranked = map_slices(texts.where("doc is not null"), ["text"], _rank_stretches(threshold), RANKED)
    stretches = _compared(ranked).where("again or open").groupBy("doc").agg(_strings("again"), _strings("open"))
    marked = texts.join(saved(spark, stretches), "doc", "left")
    single = _compared(map_slices(marked, ["text"], _rank_strings(threshold), RANKED)).where("again")
    found = marked.join(single.groupBy("doc").agg(F.collect_list("string").alias("strings")), "doc", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_slices(found, ["text"], _cut(threshold), schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
