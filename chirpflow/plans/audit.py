"""Spot checks of the text job against impact scores claimed by an outside system.

Only the tweets that claims name are scored: their ids are semi-joined into
the text job before deduplication, so auditing a sample costs a scan and
not a full feature run. The functions taking ``(spark, folder)`` read
``score_claims`` (and ``raw_tweets``, ``stop_words``) from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import audit
from chirpflow.plans.text import impact_table, text_base
from chirpflow.sources import lexicons
from chirpflow.sources.tweets import raw_tweets

# Default audit sample: size and seed.
SAMPLE_SIZE = 10
SAMPLE_SEED = "42"
CLAIM_TIEBREAK = ["created_at", "user_id", "censored_text", "impact_score"]


def score_claims(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/score_claims.parquet")


def sample_claim_rows(claims: DataFrame, n: int = SAMPLE_SIZE, seed: str = SAMPLE_SEED) -> DataFrame:
    return audit.sample_records(claims, n, seed, "tweet_id", CLAIM_TIEBREAK)


def reconcile(spark: SparkSession, claims: DataFrame, raw: DataFrame, stop: DataFrame) -> DataFrame:
    ids = claims.select(audit.claim_id(F.col("tweet_id")).alias("id")).filter(
        F.col("id").isNotNull()
    ).distinct()
    actual = impact_table(text_base(raw, only_ids=ids), stop)
    return audit.reconcile_scores(claims, actual)


def column_head(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return audit.column_head(score_claims(spark, folder), "tweet_id", n)


def sample_claims(spark: SparkSession, folder: str) -> DataFrame:
    return sample_claim_rows(score_claims(spark, folder))


def reconcile_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(
        spark, score_claims(spark, folder), raw_tweets(spark, folder), lexicons.stop_words(spark, folder)
    )


def audit_impact_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a repeatable sample of claims.

    The sample has at most ``SAMPLE_SIZE`` rows by construction, so it is
    broadcast into the claim-id semi-join without a count.
    """
    sample = F.broadcast(sample_claim_rows(score_claims(spark, folder)))
    return reconcile(spark, sample, raw_tweets(spark, folder), lexicons.stop_words(spark, folder))
