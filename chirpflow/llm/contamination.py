"""Benchmark text in training documents, found with an FM-index of each batch of documents.

A document is contaminated where ten words in a row also stand in a benchmark
item. Each slice of the documents is indexed as one sequence of words and
searched for all benchmark windows at once. Words that the benchmark lacks
cannot be in a window, so a row of them is one break in the sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import saved
from chirpflow.llm.fm_index import FMIndex
from chirpflow.llm.sieve import may_hold
from chirpflow.llm.slices import with_columns

WINDOW = 10
#: Everything but digits, a-z and characters beyond ASCII separates words; A-Z count as a-z.
LOWERED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of documents that share one index, and windows searched for at a time.
SHARD, SEARCHED = 2_000_000, 200_000
BREAK = np.zeros(1, dtype=np.int32)
#: Benchmark texts are searched for in parts of about this size, as every task holds one part in memory.
PART_BYTES = 16_000_000
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
HITS = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWERED).split()


class Windows:
    """The windows of a set of benchmark items, by length and in order of their hashes."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        coded = []
        for _, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            coded.append(np.array(ids, dtype=np.int32))
        self.symbols = np.concatenate([*coded, np.zeros(0, dtype=np.int32)])
        self.ends = np.cumsum([len(c) for c in coded])
        starts: dict[int, list[np.ndarray]] = {}
        for end, ids in zip(self.ends, coded):
            if len(ids):
                width = min(WINDOW, len(ids))
                starts.setdefault(width, []).append(np.arange(end - len(ids), end - width + 1))
        self.by_length = {length: np.concatenate(places) for length, places in starts.items()}

    def _possible(self, sequence: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Where the benchmark has windows of words that all stand in the sequence, by length and some at a time."""
        absent = np.ones(len(self.vocabulary) + 1, dtype=np.int32)
        absent[sequence] = 0
        before = np.concatenate([[0], np.cumsum(absent[self.symbols])])
        for length, starts in self.by_length.items():
            starts = starts[before[starts + length] == before[starts]]
            for at in range(0, len(starts), SEARCHED):
                yield length, starts[at : at + SEARCHED]

    def search(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """Per text: its number of words, which of them are hit, and the items that they come from."""
        get = self.vocabulary.get
        coded = []
        for words in map(words_of, texts):
            coded.append(np.fromiter(map(get, words, repeat(0)), dtype=np.int32, count=len(words)))
        found = [(len(c), np.zeros(len(c), dtype=bool), set()) for c in coded]
        sequence = np.concatenate([x for c in coded for x in (BREAK, c)] + [BREAK])
        offsets = np.cumsum([0] + [len(c) + 1 for c in coded]) + 1
        places = np.flatnonzero((sequence != 0) | (np.concatenate([[1], sequence[:-1]]) != 0))
        values, symbols = np.unique(sequence[places], return_inverse=True)
        if len(values) < 2:
            return found
        index = FMIndex(symbols)
        for length, starts in self._possible(sequence):
            patterns = np.searchsorted(values, self.symbols[starts[:, None] + np.arange(length)])
            low, high = index.search(patterns)
            owner = np.repeat(np.searchsorted(self.ends, starts, side="right"), high - low)
            at = places[index.locate(_ranges(low, high))]
            document = np.searchsorted(offsets, at, side="right") - 1
            for doc, first, item in zip(document, at - offsets[document], owner):
                found[doc][1][first : first + length] = True
                if self.names[item] is not None:
                    found[doc][2].add(self.names[item])
        return found


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, one range after the other."""
    return np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - high, high - low)


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def read_windows(benchmark: DataFrame) -> Iterator[Windows]:
    """The windows of a benchmark with item_id and text, in parts of about ``PART_BYTES`` of text; at least one.

    An item of fewer than ten words is one window; items without words match
    nothing, and items without an id hit words but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield Windows([tuple(r) for r in rows.toLocalIterator()])


def _listed(found: list[tuple[int, np.ndarray, set[str]]]) -> list[pa.Array]:
    return [
        pa.array([n for n, _, _ in found], pa.int64()),
        pa.array([_spans(hit) for _, hit, _ in found], SPANS),
        pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string())),
    ]


def _joined(texts: list, hits: list, items: list) -> list[pa.Array]:
    """The hits and items that several parts of a benchmark gave for each text, as if found at once."""
    found = []
    for text, spans, names in zip(texts, hits, items):
        hit = np.zeros(len(words_of(text)), dtype=bool)
        for span in spans or ():
            hit[span["first"] : span["last"] + 1] = True
        found.append((len(hit), hit, set(names or ())))
    return _listed(found)


def _search_parts(docs: DataFrame, parts: Iterator[Windows]) -> DataFrame:
    """As ``find_contamination``, from one pass over the documents for each part of the benchmark.

    The columns of ``docs`` other than text come back in a struct ``own``. Each pass stores what it found under the digest of the text, so rows need no
    id and only texts with hits are joined again.
    """
    spark, digest = docs.sparkSession, F.sha2("text", 256)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    docs = docs.select("text", F.struct(F.lit(0).alias(""), *others).alias("own"))
    passes = []
    for windows in parts:
        found = _search_once(docs.select("text"), windows)
        passes.append(saved(spark, found.where(F.size("hits") > 0).select(digest.alias("_digest"), "hits", "items")))
    hits = reduce(DataFrame.union, passes).groupBy("_digest")
    hits = hits.agg(F.flatten(F.collect_set("hits")).alias("_hits"), F.flatten(F.collect_set("items")).alias("_items"))
    hits = saved(spark, hits)
    suspect = may_hold(hits.select("_digest"), digest)
    none = [F.lit(None).cast(hits.schema[c].dataType).alias(c) for c in ("_hits", "_items")]
    held = docs.where(suspect).withColumn("_digest", digest).join(hits, "_digest", "left")
    both = docs.where(~suspect).select("*", *none).union(held.select(*docs.columns, "_hits", "_items"))
    return with_columns(both, ["text", "_hits", "_items"], _joined, HITS, SHARD).drop("_hits", "_items")


def _search_once(docs: DataFrame, windows: Windows) -> DataFrame:
    return with_columns(docs, ["text"], lambda texts: _listed(windows.search(texts)), HITS, SHARD)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word ranges, from 0, ends included) and ``items`` (sorted item ids).

    Null and empty texts have no words. All rows stay.
    """
    docs = docs.drop("n_words", "hits", "items")
    parts = read_windows(benchmark)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _search_once(docs, first)
    return _search_parts(docs, chain([first, second], parts)).select(*_own(docs.columns), "n_words", "hits", "items")


def _own(columns: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col(f"own.`{c}`").alias(c) for c in columns]


def without_words(text: str, hits: list[dict[str, int]]) -> str:
    """The text without the given word ranges and what stands between their words."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for hit in hits:
        kept.append(text[at : places[hit["first"]][0]])
        at = places[hit["last"]][1]
    return "".join(kept) + text[at:]


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut benchmark passages out of ``text``; everything else stays, and so do all rows and columns."""
    parts = read_windows(benchmark)
    first, second = next(parts), next(parts, None)

    def cut(texts: list[str | None]) -> list[pa.Array]:
        found = zip(texts, first.search(texts))
        return [pa.array([without_words(t, _spans(hit)) if hit.any() else t for t, (_, hit, _) in found], pa.string())]

    def cut_found(texts: list[str | None], hits: list) -> list[pa.Array]:
        return [pa.array([without_words(t, h) if h else t for t, h in zip(texts, hits)], pa.string())]

    if second is None:
        return with_columns(docs, ["text"], cut, "text string", SHARD).select(*docs.columns)
    found = _search_parts(docs, chain([first, second], parts)).select("text", "hits", "own")
    return with_columns(found, ["text", "hits"], cut_found, "text string", SHARD).select(*_own(docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
