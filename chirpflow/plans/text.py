"""The text job: per-tweet censored text, impact score and term frequencies.

English tweets are validated and deduplicated by id once. Deduplication
shuffles by tweet id, and every later step (censoring, impact, term counts)
groups by that id, so Spark plans all of them inside the same partitions
without another exchange.

The functions taking ``(spark, folder)`` read ``raw_tweets``, ``stop_words``
and ``banned_words`` from ``folder`` and are the registered queries of this
module. The per-row queries keep repeated captures: each raw row is numbered
and clustered by its number once, so their lexicon joins and regrouping stay
within partitions too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import strip_urls
from chirpflow.functions.times import epoch_seconds, parse_tweet_time
from chirpflow.operators import text as textops
from chirpflow.operators import tweets
from chirpflow.sources import lexicons, stages
from chirpflow.sources.tweets import raw_tweets

TEXT_FEATURE_COLUMNS = [
    "fav_cnt",
    "id",
    "fl_cnt",
    "rt_cnt",
    "tweet",
    "epochtime",
    "censored",
    "imapctscore",
    "freqmap",
]

# The week from 2026-03-09 UTC, the default window of the topic query.
TOPIC_WEEK = (1773014400, 1773619199)
ALL_USERS = (0, 9223372036854775807)


def text_rows(raw: DataFrame) -> DataFrame:
    """Validated English rows in the narrow form the text job reads."""
    return tweets.filter_text_tweets(raw).select(
        "id",
        "created_at",
        "text",
        F.col("user.id").alias("user_id"),
        F.col("user.followers_count").alias("followers_count"),
        "favorite_count",
        "retweet_count",
    )


def text_base(raw: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """One validated English row per tweet id.

    ``only_ids`` (one column ``id``) restricts the work to those tweets before
    deduplication, which leaves the surviving row of each id unchanged.
    """
    rows = text_rows(raw)
    if only_ids is not None:
        rows = rows.join(only_ids, "id", "left_semi")
    return tweets.dedup_tweets(rows)


def engagement_table(base: DataFrame) -> DataFrame:
    return base.select(
        F.col("favorite_count").alias("fav_cnt"),
        "id",
        F.col("created_at").alias("ts"),
        F.col("followers_count").alias("fl_cnt"),
        F.col("retweet_count").alias("rt_cnt"),
        F.col("text").alias("tweet"),
    )


def text_feature_table(
    base: DataFrame, stop: DataFrame, banned: DataFrame, censor_mode: str = "substring"
) -> DataFrame:
    """The text features of deduplicated rows (see ``text_base``)."""
    rows = base.select(
        F.col("favorite_count").alias("fav_cnt"),
        "id",
        F.col("followers_count").alias("fl_cnt"),
        F.col("retweet_count").alias("rt_cnt"),
        F.col("text").alias("tweet"),
        epoch_seconds(parse_tweet_time(F.col("created_at"))).alias("epochtime"),
    )
    rows = textops.censor(rows, banned, text="tweet", out="censored", mode=censor_mode)
    rows = textops.impact_score(
        rows,
        stop,
        text="tweet",
        counters=("fav_cnt", "fl_cnt", "rt_cnt"),
        words_out="_words",
        out="imapctscore",
    )
    rows = textops.term_frequencies(rows, stop, text="tweet", out="freqmap")
    return rows.select(*TEXT_FEATURE_COLUMNS)


def impact_table(base: DataFrame, stop: DataFrame) -> DataFrame:
    """``id, actual``: only the impact score of deduplicated rows."""
    scored = textops.impact_score(
        base.select("id", "text", "favorite_count", "followers_count", "retweet_count"),
        stop,
        counters=("favorite_count", "followers_count", "retweet_count"),
        out="actual",
    )
    return scored.select("id", "actual")


def numbered_rows(df: DataFrame) -> DataFrame:
    """Every row with a unique ``_row_number``, clustered by it.

    Per-row results over a table with repeated rows need a row key. Clustering
    once by that key lets the later lexicon joins and regrouping reuse the
    partitioning instead of shuffling per step.
    """
    return df.withColumn("_row_number", F.monotonically_increasing_id()).repartition("_row_number")


# ----------------------------------------------------------------------------
# Registered queries: (spark, folder) -> DataFrame


def build_text_features(spark: SparkSession, folder: str) -> DataFrame:
    """Text features of every English tweet, stored as Parquet."""
    raw = raw_tweets(spark, folder)
    stop = lexicons.stop_words(spark, folder)
    banned = lexicons.banned_words(spark, folder)
    path = f"{stages.new_run_dir(spark, 'text-features')}/text_features"
    return stages.materialize(spark, path, lambda: text_feature_table(text_base(raw), stop, banned))


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same features in one plan, without a stored table."""
    return text_feature_table(
        text_base(raw_tweets(spark, folder)),
        lexicons.stop_words(spark, folder),
        lexicons.banned_words(spark, folder),
    )


def engagement_counters(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_table(text_base(raw_tweets(spark, folder)))


def strip_urls_narrow(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tweets(spark, folder)
    return raw.select("id", "text", strip_urls(F.col("text"), "narrow").alias("stripped"))


def strip_urls_full(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tweets(spark, folder)
    return raw.select("id", "text", strip_urls(F.col("text"), "full").alias("stripped"))


def tokenize_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return textops.tokenize(raw_tweets(spark, folder), "text", ("id",))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = textops.tokenize(raw_tweets(spark, folder), "text", ("id",))
    return textops.remove_stop_words(tokens, lexicons.stop_words(spark, folder)).select(
        "id", "pos", "term"
    )


def _term_frequencies(spark: SparkSession, folder: str, fold_case: bool) -> DataFrame:
    rows = numbered_rows(raw_tweets(spark, folder).select("id", "text"))
    tf = textops.term_frequencies(
        rows, lexicons.stop_words(spark, folder), text="text", fold_case=fold_case, key=("_row_number",)
    )
    return tf.select("id", "freqmap")


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return _term_frequencies(spark, folder, fold_case=False)


def term_frequencies_folded(spark: SparkSession, folder: str) -> DataFrame:
    return _term_frequencies(spark, folder, fold_case=True)


def impact_score(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tweets(spark, folder)
    rows = numbered_rows(
        raw.select(
            "id",
            "text",
            "favorite_count",
            F.col("user.followers_count").alias("followers_count"),
            "retweet_count",
        )
    )
    scored = textops.impact_score(rows, lexicons.stop_words(spark, folder), key=("_row_number",))
    return scored.select("id", "words", "impact")


def _censor(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    rows = numbered_rows(raw_tweets(spark, folder).select("id", "text"))
    out = textops.censor(rows, lexicons.banned_words(spark, folder), text="text", mode=mode, key=("_row_number",))
    return out.select("id", "text", "censored")


def censor_substring(spark: SparkSession, folder: str) -> DataFrame:
    return _censor(spark, folder, "substring")


def censor_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return _censor(spark, folder, "token")


def topic_tfidf(
    spark: SparkSession,
    folder: str,
    time_range: tuple[int, int] = TOPIC_WEEK,
    user_range: tuple[int, int] = ALL_USERS,
) -> DataFrame:
    base = text_base(raw_tweets(spark, folder)).select(
        "id",
        "text",
        "user_id",
        epoch_seconds(parse_tweet_time(F.col("created_at"))).alias("epoch"),
    )
    return textops.topic_tfidf(
        base, lexicons.stop_words(spark, folder), *time_range, *user_range
    ).select("term", "tf_sum", "df", "score")
