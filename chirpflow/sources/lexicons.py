"""Word lists: stop words, popular hashtags and the ROT13-encoded banned words.

A list is a table of raw lines. Loading removes one trailing carriage return,
lower-cases (and for the banned list first decodes ROT13) and keeps distinct
entries. Nothing else is trimmed, so a line with a leading space matches no
word. Spark chooses how to join a list from its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import drop_trailing_cr, rot13


def load_lexicon(lines: DataFrame, column: str, name: str = "word") -> DataFrame:
    """Distinct lower-case entries of a plain word list."""
    words = lines.select(F.lower(drop_trailing_cr(F.col(column))).alias(name)).distinct()
    return words


def load_encoded_lexicon(lines: DataFrame, column: str, name: str = "word") -> DataFrame:
    """Distinct lower-case entries of a ROT13-encoded word list."""
    words = lines.select(F.lower(rot13(drop_trailing_cr(F.col(column)))).alias(name)).distinct()
    return words


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a word-list text file (LF or CRLF), as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return load_lexicon(spark.read.parquet(f"{folder}/stop_words.parquet"), "word")


def popular_tags(spark: SparkSession, folder: str) -> DataFrame:
    return load_lexicon(spark.read.parquet(f"{folder}/popular_tags.parquet"), "tag", "tag")


def banned_words(spark: SparkSession, folder: str) -> DataFrame:
    return load_encoded_lexicon(spark.read.parquet(f"{folder}/banned_words.parquet"), "word")
