"""Toxic text: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text is the set of its hashed character n-grams. Each n-gram's log-count
ratio says how much likelier toxic texts hold it; logistic regression then
learns one weight per n-gram on features scaled by those ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.ngrams import code_points, ngram_buckets
from chirpflow.llm.samples import held_out, stratified_sample

SIZES = (4, 5, 6)
BITS = 20


@dataclass
class ToxicityModel:
    """``weights`` per n-gram bucket (zero: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1; a null or empty text gets the intercept's."""
        total = self.intercept
        if text:
            hits = np.concatenate([b[self.weights[b] != 0] for b in text_buckets(text)] or [[]])
            total += float(self.weights[np.unique(hits.astype(np.int64))].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def text_buckets(text: str) -> list[np.ndarray]:
    return ngram_buckets(code_points(text), SIZES, BITS)


def _feature_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [
            np.unique(np.concatenate(text_buckets(t) or [np.zeros(0)]).astype(np.uint32)).tobytes()
            for t in batch["text"].fillna("")
        ]
        yield pd.DataFrame({"label": batch["label"], "features": sets})


def fit_weights(
    labels: np.ndarray, sets: list[np.ndarray], keep: int = 20_000, steps: int = 300, decay: float = 1e-3
) -> ToxicityModel:
    """Fit on feature sets. Only the ``keep`` n-grams that tell the classes apart best get a weight.

    With nothing to learn from, every text gets the same score next to 0.
    """
    if not sets:
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), -30.0)
    toxic = labels == 1
    size = 1 << BITS
    counts = [np.zeros(size), np.zeros(size)]
    for label, features in zip(toxic, sets):
        counts[int(label)][features] += 1
    n_toxic, n_clean = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = [(counts[0] + 0.5) / (n_clean + 1), (counts[1] + 0.5) / (n_toxic + 1)]
    ratio = np.log(share[1] / share[0])
    gain = np.abs(ratio) * np.abs(share[1] - share[0])
    chosen = np.argsort(-gain, kind="stable")[:keep]
    chosen = chosen[gain[chosen] > 0]
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    picked = [c[c >= 0] for c in (column[s] for s in sets)]
    row = np.repeat(np.arange(len(sets)), [len(p) for p in picked])
    col = np.concatenate(picked) if picked else np.zeros(0, dtype=np.int64)
    value = ratio[chosen][col]
    weights, intercept = np.zeros(len(chosen)), float(np.log(n_toxic / n_clean))
    moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        margin = intercept + np.bincount(row, value * weights[col], len(sets))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.bincount(col, value * error[row], len(chosen)) / len(sets) + decay * weights
        slope = np.append(slope, error.mean())
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        move = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    out = np.zeros(size, dtype=np.float32)
    out[chosen] = weights * ratio[chosen]
    return ToxicityModel(out, float(intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicityModel:
    """Learn from (doc_id, text) and (doc_id, toxic); at most ``per_label`` documents of either label are used."""
    chosen = stratified_sample(labels, "doc_id", "toxic", per_label)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("toxic").cast("int").alias("label"))
    )
    sets = texts.mapInPandas(_feature_sets, "label int, features binary").toPandas()
    features = [np.frombuffer(f, dtype=np.uint32) for f in sets["features"]]
    return fit_weights(sets["label"].to_numpy(), features)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) from the whole text of each row; all rows stay."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, having learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
