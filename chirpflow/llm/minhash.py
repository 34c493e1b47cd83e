"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

A document is its set of five-word shingles. Many universal hash minima sign
the set; documents that agree on a whole band of minima are candidates, their
signatures are compared, and what remains is confirmed on the full sets.
Documents with equal sets are one class and only its first member is compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import connected_components, saved
from chirpflow.llm.sieve import may_hold
from chirpflow.llm.slices import map_slices
from chirpflow.llm.tiles import tiled

WORDS = 5
HASHES = 128
ROWS = 4  # of a band: a pair of similarity 0.75 shares one of the 32 bands but for 5 in a million
SIMILAR = 75  # percent
#: Signatures of a pair of similarity 0.75 agree on fewer minima than this once in millions of pairs.
AGREE = 70
TILE = 512

_RANDOM = np.random.default_rng(20_011)
FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
PLACES = _RANDOM.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles.

    Words are what white space separates, with A-Z in lower case. Fewer words
    make one shingle of all; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        mixed += hashed[place : len(words) - width + 1 + place] * PLACES[place]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    folded = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        block = FACTORS * folded[None, at : at + 2048]
        block += SHIFTS
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _sign(docs: pa.RecordBatch) -> pa.RecordBatch:
    sizes, same, signatures = [], [], []
    for text in docs.column("text"):
        items = shingles(text.as_py())
        sizes.append(len(items))
        same.append(xxhash.xxh3_128_digest(items.tobytes()))
        signatures.append(signature(items).tobytes())
    columns = [docs.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(signatures, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "same", "signature"])


def agreement(one: Column, two: Column) -> Column:
    """On how many minima two signatures agree."""
    places = F.sequence(F.lit(1), F.lit(HASHES * 4 - 3), F.lit(4))
    return F.size(F.filter(places, lambda at: F.substring(one, at, F.lit(4)) == F.substring(two, at, F.lit(4))))


def alike(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough to link."""
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(one) + len(two) - shared)


def _similar(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs whose texts are ``alike``; the texts of hubs are cut into shingles once."""
    known = lru_cache(maxsize=16)(shingles)
    texts = zip(pairs.column("text"), pairs.column("hub_text"))
    linked = pa.array([alike(shingles(a.as_py()), known(b.as_py())) for a, b in texts], pa.bool_())
    return pairs.select(["rep", "hub"]).rename_columns(["one", "two"]).filter(linked)


def bands(signed: Column) -> Column:
    """One key per band of the signature."""
    width = ROWS * 4
    return F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // ROWS - 1)),
        lambda i: F.xxhash64(i, F.substring(signed, i * width + 1, F.lit(width))),
    )


def _links_across(tile: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between members of different components in one tile of a bucket.

    A pair is looked at in the first band that it shares. Pairs that earlier
    links of the tile have already brought together are not compared again.
    """
    own = np.flatnonzero(tile["block"] == tile["row_block"])
    other = np.flatnonzero(tile["block"] == tile["column_block"])
    signs = np.frombuffer(b"".join(tile["signature"]), dtype=np.uint32).reshape(-1, HASHES)
    ids, texts = tile["rep"].to_numpy(), tile["text"].to_numpy()
    parts, root = np.unique(tile["component"], return_inverse=True)
    before = int(tile["band_no"].iloc[0])
    within = bool((tile["row_block"] == tile["column_block"]).all())
    sets: dict[int, np.ndarray] = {}
    links = []
    for i in own:
        rest = other[other > i] if within else other
        rest = rest[root[rest] != root[i]]
        same = signs[rest] == signs[i]
        earlier = same[:, : before * ROWS].reshape(len(rest), before, ROWS).all(axis=2).any(axis=1)
        for j in rest[(same.sum(axis=1) >= AGREE) & ~earlier]:
            if root[i] == root[j]:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingles(texts[k])
            if alike(sets[i], sets[j]):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["one", "two"], dtype="int64")


def near_duplicate_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id (a whole number) and text. Documents link when 100 *
    shared shingles >= 75 * all shingles of both. Null texts and texts without
    words have no shingles and link with nothing. A component is named after its
    smallest doc_id, which is the one kept. Rows with equal texts all come back;
    rows that repeat a doc_id share its component. No rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, same binary, signature binary"
    signed = saved(spark, map_slices(docs, ["text"], _sign, schema))
    classes = (
        signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
    )
    banded = classes.select("rep", F.posexplode(bands(F.col("signature"))).alias("band_no", "band"))
    shared = banded.groupBy("band_no", "band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(spark, banded.join(shared.drop("n"), ["band_no", "band"]))

    met = buckets.select("rep").distinct()
    signs = classes.join(met, "rep")
    near = docs.where(may_hold(met, F.col("doc_id"))).withColumnRenamed("doc_id", "rep")
    texts = saved(spark, near.join(signs, "rep").dropDuplicates(["rep"]).select("rep", "signature", "text"))
    hubs = texts.select(*(F.col(c).alias(f"hub_{c}") for c in texts.columns))
    pairs = buckets.where("rep <> hub").select("rep", "hub").distinct()
    likely = (
        pairs.join(texts, "rep")
        .join(hubs, F.col("hub") == F.col("hub_rep"))
        .where(agreement("signature", "hub_signature") >= AGREE)
        .select(F.col("rep").cast("long"), F.col("hub").cast("long"), "text", "hub_text")
    )
    close = map_slices(likely, ["text", "hub_text"], _similar, "one long, two long")
    parts = connected_components(spark, close)

    # A bucket may still hold links between members that its hub did not bring together.
    placed = buckets.join(parts, F.col("rep") == F.col("node"), "left").select(
        "band_no", "band", "rep", F.coalesce("component", "rep").alias("component")
    )
    open_buckets = (
        placed.groupBy("band_no", "band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    )
    unsettled = placed.join(open_buckets.select("band_no", "band"), ["band_no", "band"])
    across = (
        tiled(unsettled, ["band_no", "band"], "rep", TILE)
        .join(texts, "rep")
        .groupBy("band_no", "band", "row_block", "column_block")
        .applyInPandas(_links_across, "one long, two long")
    )
    whole = connected_components(spark, parts.union(across))
    named = classes.select("same", "rep").join(whole, F.col("rep") == F.col("node"), "left")
    return signed.join(named, "same", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "rep", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "rep", "doc_id")).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
