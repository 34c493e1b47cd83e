"""How many tokens a byte-level BPE tokenizer makes of each text, without encoding the texts.

Such a tokenizer cuts a text into words first and encodes each on its own, so a
text's count is the sum over its words. Counts of frequent words come from a
small table that every task gets; a worker encodes other words once and
remembers them. No word leaves the task that read it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from chirpflow.llm.slices import map_slices

#: How byte-level tokenizers cut texts into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"\S(?=\s)")
#: Characters cut into words at a time, words that a worker remembers, and their greatest length.
BLOCK, REMEMBERED, LONGEST = 1_000_000, 300_000, 64


class UnsettledWord(ValueError):
    """A word with characters that Unicode tables of different age may class differently."""


class WordLengths(dict):
    """Tokens per word: a table of frequent words in front of a worker's own memory."""

    def __init__(self, frequent: dict[str, int], library: Tokenizer):
        super().__init__(frequent)
        self.library, self.learnt = library, {}

    def __missing__(self, word: str) -> int:
        length = self.learnt.get(word)
        if length is None:
            if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
                raise UnsettledWord(word)
            length = len(self.library.encode(word, add_special_tokens=False).ids)
            if len(word) <= LONGEST:
                if len(self.learnt) >= REMEMBERED:
                    self.learnt.clear()
                self.learnt[word] = length
        return length


def _blocks(text: str) -> Iterator[str]:
    """A long text in parts that end with a word, as white space always begins a new one."""
    start = 0
    while start < len(text):
        end = WORD_END.search(text, start + BLOCK) if len(text) - start > BLOCK else None
        yield text[start : end.end() if end else len(text)]
        start = end.end() if end else len(text)


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for a tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer: str, frequent: dict[str, int] | None = None):
        described = json.loads(tokenizer)
        splitter = described["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("only byte-level tokenizers with their usual word pattern are supported")
        if splitter.get("add_prefix_space") or described["normalizer"]:
            raise ValueError("tokenizers that change texts before they cut them are not supported")
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t["content"] for t in described["added_tokens"]]
        if any(t[flag] for t in described["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        longest_first = sorted(special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if special else None
        self.lengths = WordLengths(frequent or {}, self.library)

    def words(self, text: str) -> Iterator[list[str]]:
        for part in self.special.split(text) if self.special else [text]:
            yield from map(WORD.findall, _blocks(part))

    def count(self, text: str) -> int:
        try:
            special = len(self.special.findall(text)) if self.special else 0
            return special + sum(sum(map(self.lengths.__getitem__, words)) for words in self.words(text))
        except UnsettledWord:
            return len(self.library.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> TokenCounter:
    """A worker reads each tokenizer once and keeps what it learns about words."""
    return TokenCounter(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file on the machine that starts the job; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def frequent_lengths(docs: DataFrame, tokenizer: str, documents: int = 2000, words: int = 20_000) -> dict[str, int]:
    """Tokens of at most ``words`` frequent words, from the first ``documents`` texts of one part of the table.

    The table only saves time: it holds the right count of every word in it, and
    words that it lacks are counted too. One task finds it and returns one row.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen, left = TokenCounter(tokenizer), Counter(), documents
        for batch in batches:  # all are read, as a task must take its whole input
            for text in batch.column(0).slice(0, left):
                for found in counter.words(text.as_py() or ""):
                    seen.update(w for w in found if len(w) <= LONGEST)
            left = max(left - batch.num_rows, 0)
        lengths = {}
        for word, _ in seen.most_common(words):
            try:
                lengths[word] = counter.lengths[word]
            except UnsettledWord:
                continue
        if lengths:
            columns = [pa.array([list(lengths)]), pa.array([list(lengths.values())], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["words", "lengths"])

    found = docs.select("text").mapInArrow(gather, "words array<string>, lengths array<int>").first()
    return dict(zip(found["words"], found["lengths"])) if found else {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text, without begin or end tokens.

    Special strings within a text count as the tokenizer treats them by default:
    as one token. Null and empty texts have none. All rows and other columns stay.
    """
    docs = docs.drop("n_tokens")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))
    schema = StructType([*docs.schema.fields, StructField("n_tokens", LongType())])

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(tokenizer)
        counter.lengths.update(frequent.value)
        texts = part.column(part.schema.get_field_index("text"))
        counts = pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())
        return pa.RecordBatch.from_arrays([*part.columns, counts], names=schema.names)

    return map_slices(docs, ["text"], count, schema)


def document_tokens(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more tokens than ``limit``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = count_tokens(docs.withColumn("n_bytes", size), read_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
