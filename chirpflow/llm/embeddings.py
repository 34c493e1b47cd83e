"""Near-duplicate embeddings: all pairs of one label whose cosine reaches a threshold.

Vectors are quantised to int8 and compared tile by tile with matrix products.
Every vector carries a bound on its quantisation error, so a quantised cosine
tells for certain that most pairs lie below the threshold; only the others are
recomputed in double precision. Identical vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import connected_components, saved
from chirpflow.llm.tiles import tiled

TILE = 2048


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, their scales, and the length of what rounding left out of each."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs with cosine >= threshold, decided in double precision.

    With unit vectors x = q + e and y = r + f, |x·y - q·r| <= |e| + |f| + |e||f|,
    so a pair whose quantised product stays below the threshold by more than
    that cannot reach it.
    """
    one, two = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (left, right))
    (q, s, e), (r, t, f) = quantise(one), quantise(two)
    # Sums of int8 products are whole numbers below 2**24 for up to 1,040 dimensions; more need doubles.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    rough = (q.astype(exact) @ r.astype(exact).T) * np.outer(s, t)
    slack = e[:, None] + f[None, :] + np.outer(e, f) + 1e-6
    i, j = np.nonzero(rough + slack >= threshold)
    keep = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        x, y = left[i[part]], right[j[part]]
        dot = np.einsum("ij,ij->i", x, y)
        size = np.sqrt(np.einsum("ij,ij->i", x, x)) * np.sqrt(np.einsum("ij,ij->i", y, y))
        keep[part] = dot / size >= threshold
    return i[keep], j[keep]


def _tile_links(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        """Per vector of the tile: its links here, and the smallest vector it is linked with, group by group."""
        own = tile[tile["block"] == tile["row_block"].iloc[0]]
        same = bool((tile["row_block"] == tile["column_block"]).all())
        other = own if same else tile[tile["block"] != tile["row_block"].iloc[0]]
        if own.empty or other.empty:
            return pd.DataFrame({"rep": [], "n": [], "root": []})
        i, j = close_pairs(*(np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (own, other)), threshold)
        if same:
            i, j = i[i < j], j[i < j]
        ids = np.concatenate([own["rep"].to_numpy(), other["rep"].to_numpy()])
        copies = np.concatenate([own["copies"].to_numpy(), other["copies"].to_numpy()])
        a, b = i, j + len(own)
        count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:  # spread the smallest id along the links until it settles
            least = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            if same:
                root[: len(own)] = root[len(own) :] = np.minimum(root[: len(own)], root[len(own) :])
            if (root == before).all():
                break
        linked = count > 0
        return pd.DataFrame({"rep": ids[linked], "n": count[linked].astype(np.int64), "root": root[linked]})

    return links


def near_duplicate_vectors(
    spark: SparkSession, rows: DataFrame, threshold: float = 0.93, tile: int = TILE
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``rows`` has vec_id, embedding and label. Vectors link when their labels are
    equal and not null and their cosine reaches ``threshold``. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing,
    nor do vectors of different lengths. An empty table gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = rows.select("vec_id", "label", vector.alias("vector"), usable.alias("usable"))
    same = ["label", "vector"]
    classes = saved(spark, rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    blocked = tiled(classes.withColumn("length", F.size("vector")), ["label", "length"], "rep", tile)
    found = saved(
        spark,
        blocked.groupBy("label", "length", "row_block", "column_block").applyInPandas(
            _tile_links(threshold), "rep long, n long, root long"
        ),
    )
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    components = connected_components(spark, found.select("rep", "root"))
    known = (
        classes.join(counts, "rep", "left")
        .join(components, F.col("rep") == F.col("node"), "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(known, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings, compared within each label."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
