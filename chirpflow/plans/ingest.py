"""Ingest of raw JSON dump lines and the quarantine of malformed ones.

``ingest_files`` reads dump files directly (plain or gzip, a file, folder or
glob); the registered queries read the ``tweet_lines`` table of ``folder``,
which holds the same lines with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.sources import tweets as tweetsrc


def ingest_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(tweets, malformed)`` from JSON dump files."""
    lines = tweetsrc.read_json_lines(spark, path)
    return tweetsrc.parse_tweet_lines(lines), tweetsrc.malformed_tweet_lines(lines)


def ingest_tweet_json(spark: SparkSession, folder: str) -> DataFrame:
    return tweetsrc.parse_tweet_lines(tweetsrc.tweet_lines(spark, folder))


def malformed_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tweetsrc.malformed_tweet_lines(tweetsrc.tweet_lines(spark, folder))
