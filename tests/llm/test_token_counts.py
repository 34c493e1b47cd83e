"""Token counts, compared with what the tokenizer library gives for the whole text."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from chirpflow.llm.token_counts import TokenCounter, count_tokens, frequent_lengths, read_tokenizer
from tests.llm.rows import documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made-up texts with characters on which word patterns differ most easily.
PIECES = ["'s", "'", "I'll", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "é", "ß12", "½", "²", "٣", "一二", "!?",
          "<|endoftext|>", "<|endoftext", "|>", "́", "​", "\U0001f600", "͸", "\U0001e6c0", "꟎", "_a", "x" * 70]


def odd_texts() -> list[str]:
    pick = random.Random(8)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 12))) for _ in range(3000)]


def library_counts(texts: list[str | None]) -> list[int]:
    library = Tokenizer.from_str(read_tokenizer())
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_odd_characters_and_special_strings_count_as_in_the_library():
    counter = TokenCounter(read_tokenizer(), {" the": 1})
    assert [counter.count(t) for t in odd_texts()] == library_counts(odd_texts())


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr("chirpflow.llm.token_counts.BLOCK", 50)
    texts = ["".join(odd_texts()), prose(1, 500), "  \n" * 100 + "end", "a" * 400, " " * 400]
    assert [TokenCounter(read_tokenizer()).count(t) for t in texts] == library_counts(texts)


def test_all_rows_and_columns_stay(spark):
    rows = [(d, t, "kept") for d, t in [*documents(), *documents()[:5], *enumerate(odd_texts()[:200], start=1000)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = count_tokens(docs.withColumn("n_tokens", docs.text), read_tokenizer())
    assert found.columns == ["doc_id", "text", "n_words", "n_tokens"]
    expected = [(*row, n) for row, n in zip(rows, library_counts([r[1] for r in rows]))]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert count_tokens(docs.limit(0), read_tokenizer()).count() == 0


def test_the_table_of_frequent_words_is_bounded(spark):
    docs = spark.createDataFrame([(1, "b b b c c d"), (2, None)], "doc_id long, text string").coalesce(1)
    assert frequent_lengths(docs, read_tokenizer(), words=2) == {" b": 1, " c": 1}
