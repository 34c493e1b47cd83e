"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch are joined and indexed with a suffix array. A binary
search for every piece of the vocabulary gives all places where it occurs;
these edges are sorted by where they end and relaxed from left to right. An
edge is kept if byte-pair merging would leave a boundary between its piece and
the one before, which holds for exactly one edge per place, so the result is
that of the merge procedure itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from chirpflow.llm.fm_index import prefix_order
from chirpflow.llm.slices import release_memory

SPACE = "▁"
UNITS = re.compile(r" *[^ \n]+| +|\n")
NEVER = np.int64(1) << 40
#: Characters of text handled at a time, and words whose pieces a worker remembers.
BLOCK = 1_500_000
REMEMBERED = 200_000
#: New words that are indexed together.
INDEXED = 20_000


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback, and how its pieces merge."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        self.size = size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.bytes = [
            b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)
        ]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.longest_run = max(len(p) for p in self.ids if not p.strip(SPACE))
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", p) for p in self.ids):
            raise ValueError("pieces that reach over a space or a line break are not supported")
        rank = np.array([-model.get_score(i) for i in range(size)] + [NEVER]).astype(np.int64)
        self.rank = rank
        split = {}
        for piece, i in self.ids.items():
            if len(piece) > 1 and piece.strip(SPACE):
                parts = self.merge(piece, last=True)
                if len(parts) == 2:
                    split[i] = tuple(parts)
        singles = [i for p, i in self.ids.items() if len(p) == 1]
        self.usable = np.array(sorted([*singles, *split]))
        self.length = np.array([len(p) for p in self.pieces] + [1])
        self.right, self.left = (self._spines(split, side) for side in (1, 0))
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece) if piece.strip(SPACE) else 0):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * (size + 1) + b] = rank[i]
        self.pair_keys = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys])
        self.memo = np.full(1 << 21, -1, dtype=np.int64)
        width = max(map(len, self.ids))
        self.patterns = np.zeros((len(self.usable), width), dtype=np.int32)
        for row, i in zip(self.patterns, self.usable):
            row[: len(self.pieces[i])] = [ord(c) for c in self.pieces[i]]
        self.forget()

    def merge(self, text: str, last: bool = False) -> list[int]:
        """Merge a short text the plain way; with ``last``, stop before the merge that would leave one piece."""
        parts = list(text)
        while True:
            ranked = [
                (self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids
            ]
            if not ranked or (last and len(parts) == 2):
                return [self.ids[p] for p in parts]
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _spines(self, split: dict[int, tuple[int, ...]], side: int) -> tuple[np.ndarray, np.ndarray]:
        """Each piece's outermost parts on one side, from the piece inwards, and how many there are."""
        lines = []
        for piece in range(self.size + 1):
            line = [piece]
            while line[-1] in split:
                line.append(split[line[-1]][side])
            lines.append(line)
        depth = np.array([len(x) for x in lines])
        table = np.zeros((len(lines), depth.max()), dtype=np.int64)
        for row, line in zip(table, lines):
            row[: len(line)] = line
        return table, depth

    def stay_apart(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between two neighbouring pieces, for arrays of pairs."""
        keys = one * (self.size + 1) + two
        slots = (keys * 0x9E3779B1 >> 7) & (len(self.memo) - 1)
        kept = self.memo[slots]
        out = (kept & 1).astype(bool)
        new = np.flatnonzero(kept >> 1 != keys)
        if len(new):
            fresh, back = np.unique(keys[new], return_inverse=True)
            apart = self._replay(fresh // (self.size + 1), fresh % (self.size + 1))
            out[new] = apart[back]
            self.memo[slots[new]] = keys[new] << 1 | out[new]
        return out

    def _replay(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Replay the merges on both sides of a boundary in order of rank and look for one across it."""
        (right, right_depth), (left, left_depth) = self.right, self.left
        i, j = right_depth[one] - 1, left_depth[two] - 1
        apart = np.ones(len(one), dtype=bool)
        active = np.arange(len(one))
        while len(active):
            a, b, x, y = one[active], two[active], i[active], j[active]
            key = right[a, x] * (self.size + 1) + left[b, y]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            next_a = np.where(x > 0, self.rank[right[a, x - 1]], NEVER)
            next_b = np.where(y > 0, self.rank[left[b, y - 1]], NEVER)
            apart[active[(across < next_a) & (across <= next_b)]] = False
            first = next_a <= next_b
            i[active] -= first & (x > 0)
            j[active] -= ~first & (y > 0)
            active = active[apart[active] & ((x > 0) | (y > 0))]
        return apart

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece, by binary search in the suffix array."""
        width = self.patterns.shape[1]
        order = prefix_order(text, width)
        padded = np.concatenate([text, np.zeros(width, dtype=np.int32)])
        present = np.isin(self.patterns, np.append(np.unique(text), 0)).all(axis=1)
        patterns, pieces = self.patterns[present], self.usable[present]

        def bound(patterns: np.ndarray, upper: bool) -> np.ndarray:
            low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), len(text))
            for _ in range(len(text).bit_length()):
                middle = np.minimum((low + high) // 2, len(text) - 1)
                window = np.where(patterns > 0, padded[order[middle][:, None] + np.arange(width)], 0)
                differs = window != patterns
                place = differs.argmax(axis=1)[:, None]
                below = np.take_along_axis(window < patterns, place, 1)[:, 0]
                right = np.where(differs.any(axis=1), below, upper) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            return low

        first = bound(patterns, False)
        window = padded[order[np.minimum(first, len(text) - 1)][:, None] + np.arange(width)]
        found = ((window == patterns) | (patterns == 0)).all(axis=1) & (first < len(text))
        first, pieces = first[found], pieces[found]
        count = bound(patterns[found], True) - first
        rows = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return order[rows], np.repeat(pieces, count)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words; no word may hold two spaces in a row."""
        joined = "\0".join(words).replace(" ", SPACE)
        text = np.frombuffer(f"{joined}\0".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int32)
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths + 1) - 1
        # A NUL inside a word must not look like the end of one.
        inner = np.ones(len(text), dtype=bool)
        inner[ends] = False
        text[inner & (text == 0)] = 0x110000
        start, piece = self._occurrences(text)
        alone = inner.copy()
        alone[start[self.length[piece] == 1]] = False
        start = np.concatenate([start, np.flatnonzero(alone)])
        piece = np.concatenate([piece, np.full(alone.sum(), self.size)])
        begins = np.repeat(ends - lengths, lengths + 1)
        reach = start + self.length[piece] - begins[start]
        order = np.argsort(reach.astype(np.uint16) if lengths.max() < 65_536 else reach, kind="stable")
        start, piece, reach = start[order], piece[order], reach[order]
        last = np.full(len(text) + 1, -1)
        stops = np.searchsorted(reach, np.arange(1, lengths.max() + 2))
        for a, b in zip(stops, stops[1:]):
            s, p = start[a:b], piece[a:b]
            before = last[s]
            fits = before < 0
            inside = np.flatnonzero(~fits)
            fits[inside] = self.stay_apart(before[inside], p[inside])
            last[s[fits] + self.length[p[fits]]] = p[fits]
        at, firsts = ends[lengths > 0], (ends - lengths)[lengths > 0]
        places = []
        while len(at):
            at = at - self.length[last[at]]
            places.append(at)
            more = at > firsts
            at, firsts = at[more], firsts[more]
        places = np.sort(np.concatenate(places or [np.zeros(0, dtype=np.int64)]))
        reached = np.append(places[1:], len(text))
        stop = np.minimum(reached, ends[np.searchsorted(ends, places)])
        return self._with_bytes(last[stop], text[places], np.searchsorted(ends, places), len(words))

    def _with_bytes(
        self, ids: np.ndarray, codes: np.ndarray, word: np.ndarray, words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(ids == self.size)
        spelled = [chr(c % 0x110000).encode("utf-8", "replace") for c in codes[unknown]]
        copies = np.ones(len(ids), dtype=np.int64)
        copies[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, copies)
        out[out == self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return np.bincount(word, copies, words).astype(np.int64), out.astype(np.int32)

    def _spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces; full-length pieces come first."""
        whole, rest = divmod(count, self.longest_run)
        return [self.ids[SPACE * self.longest_run]] * whole + self.merge(SPACE * rest)

    def forget(self) -> None:
        """Free the memory of learnt words."""
        self.known_words: dict[str, int] = {}
        self.known_counts = np.zeros(0, dtype=np.int64)
        self.known_ids = np.zeros(0, dtype=np.int32)

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of new words. Of several spaces, only the last can merge with what follows."""
        if len(self.known_words) > REMEMBERED:
            self.forget()
        fresh = sorted(units - self.known_words.keys())
        if not fresh:
            return
        words = [u if u[:2] != "  " else " " + u.lstrip(" ") for u in fresh]
        found = [self.encode_words(words[at : at + INDEXED]) for at in range(0, len(words), INDEXED)]
        counts, ids = (np.concatenate(x) for x in zip(*found))
        if any(u[:2] == "  " for u in fresh):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k, unit in enumerate(fresh):
                spaces = len(unit) - len(unit.lstrip(" "))
                if spaces > 1:
                    bare = parts[k][0] == self.ids[SPACE]
                    run = self._spaces(spaces if bare else spaces - 1)
                    parts[k] = np.array([*run, *parts[k][int(bare) :]], dtype=np.int32)
            counts, ids = np.array([len(p) for p in parts]), np.concatenate(parts)
        self.known_words.update(zip(fresh, range(len(self.known_words), len(self.known_words) + len(fresh))))
        self.known_counts = np.concatenate([self.known_counts, counts])
        self.known_ids = np.concatenate([self.known_ids, ids])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        out: list[np.ndarray] = []
        block: list[list[str]] = []
        size = 0
        for k, text in enumerate(texts):
            block.append(UNITS.findall(" " + text.replace(SPACE, " ")) if text else [])
            size += len(text or "")
            if size >= BLOCK or k == len(texts) - 1:
                self._learn(set().union(*block))
                firsts = np.cumsum(self.known_counts) - self.known_counts
                for units in block:
                    words = np.fromiter(map(self.known_words.__getitem__, units), dtype=np.int64, count=len(units))
                    counts = self.known_counts[words]
                    shift = np.repeat(firsts[words] - np.cumsum(counts) + counts, counts)
                    out.append(self.known_ids[shift + np.arange(len(shift))])
                block, size = [], 0
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def load_pieces(proto: bytes) -> PieceModel:
    """A worker prepares each model once."""
    model = PieceModel(proto)
    release_memory()
    return model


def read_model(path: str | None = None) -> bytes:
    """A model file on the machine that starts the job; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where about ``BLOCK`` bytes of text have gathered, so memory does not grow with the texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BLOCK
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def encode_pieces(docs: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Add ``tokens``, the piece ids of each text; with ``verify`` also ``round_trip``, whether they decode to it.

    Null and empty texts have no tokens. All rows and other columns stay. Only
    texts with the character U+2581, which decodes to a space, fail the round trip.
    """
    docs = docs.drop("tokens", *["round_trip"] * verify)
    fields = [StructField("tokens", ArrayType(IntegerType()))] + [StructField("round_trip", BooleanType())] * verify

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in (part for whole in batches for part in _slices(whole)):
            texts = batch.column("text").to_pylist()
            ids = pieces.encode(texts)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, dtype=np.int32), *ids])
            added = [pa.ListArray.from_arrays(offsets, pa.array(values))]
            if verify:
                added.append(pa.array([pieces.decode(i) == (t or "") for i, t in zip(ids, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *added], names=[*batch.schema.names, *(f.name for f in fields)]
            )
        pieces.forget()  # the worker lives on and may turn to other work
        release_memory()

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, *fields]))


def decode_pieces(rows: DataFrame, model: bytes, column: str = "decoded") -> DataFrame:
    """Add the text that ``tokens`` stand for. It equals the encoded text, but for U+2581, which becomes a space."""

    def decode(tokens: pd.Series) -> pd.Series:
        pieces = load_pieces(model)
        return pd.Series([None if t is None else pieces.decode(np.asarray(t)) for t in tokens], dtype=object)

    return rows.withColumn(column, F.pandas_udf(decode, "string")("tokens"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, read_model(), verify=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "round_trip"
    )
