"""Passages that repeat one phrase over and over, found as periodic runs of words.

A run is a stretch of words that repeats with a smallest period and cannot be
made longer. Each run holds a Lyndon word of its period's length (its root), and
for one of the two orders of words that root is the longest Lyndon word at its
place. So the longest Lyndon words of every place are found under both orders,
by the grouping phase of Baier's suffix sorter, and those that are followed by
their own copy are extended in both directions as far as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chirpflow.llm.slices import map_slices

#: A run repeats its phrase at least so many times and has at least so many words.
REPEATS, LENGTH = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Places are grouped by the Lyndon prefix known so far, smallest group first,
    and groups are settled from the greatest down. Settling a group appends its
    prefix to that of the nearest smaller place before each member, which moves
    that place to a new group just above its old one.
    """
    members: list[list[int]] = []
    width: list[int] = []
    group = [0] * (len(symbols) + 1)  # places count from 1; 0 stands before all
    places = defaultdict(list)
    for place, symbol in enumerate(symbols, 1):
        places[symbol].append(place)
    for number, symbol in enumerate(sorted(places)):
        members.append(places[symbol])
        width.append(1)
        for place in places[symbol]:
            group[place] = number
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    before, after = list(range(-1, len(symbols) + 1)), list(range(1, len(symbols) + 3))
    lengths = [0] * (len(symbols) + 1)
    current = len(members) - 1
    while current >= 0:
        long, owners = width[current], {}
        for place in sorted(p for p in members[current] if group[p] == current):
            lengths[place] = long
            left, right = before[place], after[place]
            after[left], before[right] = right, left
            owners[left] = owners.get(left, 0) + 1
        owners.pop(0, None)
        by_count = defaultdict(list)
        for place, times in owners.items():
            by_count[times].append(place)
        for times in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for place in by_count[times]:
                old = group[place]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    width.append(width[old] + times * long)
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                members[new].append(place)
                group[place] = new
        current = below[current]
    return lengths[1:]


def common_length(data: bytes, one: int, two: int, size: int) -> int:
    """How many four-byte symbols agree from the places ``one`` < ``two`` on."""

    def same(start: int, end: int) -> bool:
        return data[4 * (one + start) : 4 * (one + end)] == data[4 * (two + start) : 4 * (two + end)]

    low, high, limit = 0, 1, size - two
    while high <= limit and same(low, high):
        low, high = high, 2 * high
    high = min(high, limit + 1)  # the first difference, or the end, lies before it
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if same(low, middle) else (low, middle)
    return low


def periodic_runs(symbols: np.ndarray, repeats: int = REPEATS, least: int = LENGTH) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``repeats`` periods and ``least`` symbols.

    With three periods or more, a root and its next copy both fit into the run wherever the first root starts.
    """
    size = len(symbols)
    data, back = symbols.astype("<i4").tobytes(), symbols[::-1].astype("<i4").tobytes()
    found = set()
    for ordered in (symbols, -symbols):
        periods = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        places = np.arange(size)
        places = places[places + 2 * periods <= size]
        places = places[symbols[places] == symbols[places + periods[places]]]
        reach: dict[int, int] = {}
        for place in places.tolist():
            period = int(periods[place])
            after = place + period
            if after <= reach.get(period, 0) or data[4 * place : 4 * after] != data[4 * after : 4 * (after + period)]:
                continue
            end = after + common_length(data, place, after, size)
            start = place - common_length(back, size - after, size - place, size)
            reach[period] = end
            if end - start >= max(least, repeats * period):
                found.add((start, end - start, period))
    return found


def text_runs(words: list[bytes], repeats: int = REPEATS, least: int = LENGTH) -> list[tuple[int, int, int]]:
    """The runs of a text's words, by start and then period.

    Each word of a run stands in it once a period, so words that are too rare
    for that cut the text into stretches that are searched on their own.
    """
    numbers = dict(zip(dict.fromkeys(words), count()))
    symbols = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    often = np.bincount(symbols)[symbols] >= repeats if len(words) else np.zeros(0, dtype=bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    found = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= least:
            runs = periodic_runs(symbols[start:end], repeats, least)
            found += [(start + s, length, period) for s, length, period in runs]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def find_runs(docs: DataFrame, repeats: int = REPEATS, least: int = LENGTH) -> DataFrame:
    """Add ``runs`` (start, length and period in words, from 0) and ``collapsed``, the text with each phrase once.

    White space separates words. Runs are ordered by start, then period. Null
    and empty texts have no runs and collapse to an empty text; all rows and
    other columns stay. ``repeats`` must be at least three.
    """
    if repeats < 3:
        raise ValueError("a run must repeat its phrase three times or more")
    docs = docs.drop("runs", "collapsed")
    runs_type = docs.sparkSession.range(0).select(F.lit(None).cast(RUNS).alias("runs")).schema["runs"].dataType
    schema = StructType([*docs.schema.fields, StructField("runs", runs_type), StructField("collapsed", StringType())])

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        runs, texts = [], []
        for text in part.column(part.schema.get_field_index("text")).cast(pa.binary()):
            words = (text.as_py() or b"").split()
            runs.append(text_runs(words, repeats, least))
            texts.append(collapsed(words, runs[-1]))
        listed = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs]
        added = [pa.array(listed, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return map_slices(docs, ["text"], search, schema)


def strongest(runs: Column) -> Column:
    """The run with the greatest length for its period; the first of equal ones, or null."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), stronger)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its strongest run and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
