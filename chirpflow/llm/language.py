"""Language identification with a blended-spectrum string kernel.

Two texts are alike when they hold the same character n-grams. The kernel
counts shared n-grams of one to four letters (presence, not frequency) and
divides by the size of both sets. A few landmark texts stand for the training
sample (Nyström), and ridge regression learns one score per language from the
kernel values against them, so scoring a batch is two matrix products.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.ngrams import code_points, ngram_buckets
from chirpflow.llm.samples import held_out, stratified_sample
from chirpflow.llm.slices import with_columns

SIZES = (1, 2, 3, 4)
BITS = 13
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
BLOCK = 256


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: its n-gram buckets as a unit vector; all zero without a letter."""
    out = np.zeros((len(texts), 1 << BITS), dtype=np.float32)
    for row, text in zip(out, texts):
        letters = NOT_LETTERS.sub(" ", text or "").strip()
        if any(map(str.isalpha, letters)):  # the pattern also leaves numerals such as ² and Ⅷ
            for buckets in ngram_buckets(code_points(f" {letters} "), SIZES, BITS):
                row[buckets] = 1
            row /= np.sqrt(row.sum())
    return out


@dataclass
class LanguageModel:
    """Unit vectors of the landmark texts and, per landmark, one coefficient for each language."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its score from 0 to 1.

        Texts that are null or hold no letter are ``und`` with score 0; so is
        every text if there was nothing to learn from. Ties go to the language
        that sorts first.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, BLOCK):
            grams = presence(texts[start : start + BLOCK])
            margins = grams @ self.landmarks.T @ self.coefficients
            best = margins.argmax(axis=1)
            for i in np.flatnonzero(grams.any(axis=1)):
                names[start + i] = self.languages[best[i]]
                scores[start + i] = min(max(float(margins[i, best[i]]), 0.0), 1.0)
        return names, scores


def fit_kernel(texts: list[str], labels: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the Nyström features of the sample."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    grams = presence(texts)
    chosen = grams[np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    project = vectors[:, solid] / np.sqrt(values[solid])
    features = (grams @ chosen.T).astype(np.float64) @ project
    target = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
    normal = features.T @ features + ridge * len(texts) * np.eye(features.shape[1])
    weights = np.linalg.solve(normal, features.T @ target)
    return LanguageModel(languages, chosen, (project @ weights).astype(np.float32))


def fit_language(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; at most ``per_language`` documents of a language are used."""
    chosen = stratified_sample(labelled, "doc_id", "lang", per_language)
    sample = (
        labelled.select("doc_id", F.col("text"))
        .join(F.broadcast(chosen), "doc_id")
        .where(F.col("text").rlike(r"\p{L}"))
        .select(F.xxhash64("doc_id").alias("h"), "text", "lang")
        .toPandas()
        .sort_values(["h", "text"])
    )
    return fit_kernel(sample["text"].tolist(), sample["lang"].tolist())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged on the whole text; all rows stay."""

    def judge(texts: list[str | None]) -> list[pa.Array]:
        names, scores = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return with_columns(docs, ["text"], judge, "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learnt from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.drop("lang"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
