"""Repeated phrases, compared with a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chirpflow.llm.periods import find_runs, lyndon_lengths, periodic_runs, run_summary
from tests.llm.rows import documents, prose


def every_run(symbols: list, repeats: int, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + period < len(symbols):
            end = start
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            run = symbols[start : end + period]
            primitive = all(run[:-p] != run[p:] for p in range(1, period))
            if len(run) >= max(least, repeats * period) and primitive:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def strings():
    pick = random.Random(5)
    for number in range(600):
        symbols = [pick.randint(0, pick.choice([1, 2, 3])) for _ in range(pick.randint(0, 24))]
        yield symbols if number % 3 else (symbols[: pick.randint(1, 4)] * 9)[:22] + symbols[:5]


def test_lyndon_words_are_the_longest_at_each_place():
    for symbols in strings():
        for place, length in enumerate(lyndon_lengths(symbols)):
            ends = range(place + 1, len(symbols) + 1)
            words = [symbols[place:end] for end in ends]
            assert length == max(len(w) for w in words if all(w < w[k:] for k in range(1, len(w))))


@pytest.mark.parametrize(("repeats", "least"), [(3, 2), (4, 6)])
def test_runs_equal_a_search_over_all_periods(repeats, least):
    for symbols in strings():
        found = periodic_runs(np.array(symbols, dtype=np.int64), repeats, least)
        assert sorted(found, key=lambda r: (r[0], r[2])) == every_run(symbols, repeats, least)


def texts() -> list[tuple[int, str | None, str]]:
    phrase = prose(3, 7)
    odd = [f"{prose(1, 9)} {phrase} {phrase}\n{phrase}\t{phrase} {prose(2, 8)}", "na " * 2000 + "batman", "a b c " * 4 + "x x x x x x"]
    return [(d, t, "kept") for d, t in [*documents(), *enumerate([*odd, odd[0]], start=900)]]


def test_texts_keep_each_phrase_once(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in find_runs(docs.withColumnRenamed("runs", "note").withColumn("runs", docs.text)).collect()}
    assert len(found) == len(texts()) and found[901]["note"] == "kept"
    for number, text, _ in texts():
        words = (text or "").encode().split()
        runs = every_run(words, 4, 6) if len(words) < 500 or number == 901 else None
        if runs is None:
            continue
        assert [tuple(r) for r in found[number]["runs"]] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[number]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    assert found[901]["collapsed"] == "na batman"


def test_summary_names_the_strongest_run(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, best string")
    rows = {r["doc_id"]: r for r in run_summary(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[902])[1:6] == (2, 12, 6, 1, 6000)
    assert rows[902]["runs_sha256"] == digest("0,12,3\n12,6,1\n")
    assert rows[902]["collapsed_sha256"] == digest("a b c x")
    empty = next(d for d, t, _ in texts() if t is None)
    assert tuple(rows[empty])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert run_summary(docs.limit(0)).count() == 0
