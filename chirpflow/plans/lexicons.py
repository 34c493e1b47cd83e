"""Registered queries over the word lists of ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.sources import lexicons


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return lexicons.stop_words(spark, folder)


def load_popular_tags(spark: SparkSession, folder: str) -> DataFrame:
    return lexicons.popular_tags(spark, folder)


def decode_banned_words(spark: SparkSession, folder: str) -> DataFrame:
    return lexicons.banned_words(spark, folder)
