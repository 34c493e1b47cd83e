"""What tweets are about, which hashtags belong together and which tweets will spread."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.text import strip_urls
from chirpflow.functions.times import epoch_seconds, parse_tweet_time
from chirpflow.operators import forecasts, hashtags
from chirpflow.operators import text as textops
from chirpflow.plans.text import text_rows
from chirpflow.sources import lexicons
from chirpflow.sources.stages import checkpointed
from chirpflow.sources.tweets import raw_tweets


def strongest_captures(raw: DataFrame, stop: DataFrame) -> DataFrame:
    """``id, day, text, impact``: each original English tweet with a readable time, in its capture of greatest impact.

    Captures of equal impact go by text, then time. Captures that only differ in
    their counters are combined before their words are counted.
    """
    counters = ["favorite_count", "followers_count", "retweet_count"]
    sent = parse_tweet_time(F.col("created_at"))
    rows = text_rows(raw.where("retweeted_status is null")).where(sent.isNotNull())
    total = F.try_add(F.try_add(*(F.col(c) for c in counters[:2])), F.col(counters[2]))
    best = F.max(F.struct(total.alias("total"), *counters)).alias("best")
    seen = rows.groupBy("id", "text", "created_at").agg(best).select("id", "text", "created_at", "best.*").drop("total")
    scored = textops.impact_score(seen, stop, key=("id", "text", "created_at"))
    order = F.struct(F.col("impact").isNull(), -F.col("impact"), "text", "created_at")
    first = scored.groupBy("id").agg(F.min_by(F.struct("text", "created_at", "impact"), order).alias("row"))
    day = F.date_from_unix_date(F.floor(epoch_seconds(parse_tweet_time(F.col("row.created_at"))) / 86400).cast("int"))
    return first.select("id", day.alias("day"), "row.text", "row.impact")


def topics_by_day(tweets: DataFrame, stop: DataFrame, banned: DataFrame, terms: int = 10, each: int = 3) -> DataFrame:
    """The ``terms`` words that set each day apart, and for each the ``each`` tweets of greatest impact, censored.

    ``tweets`` has ``id, day, text, impact``. Words are ranked by their count times the logarithm of how
    rare tweets with them are on that day. Only the texts of listed tweets are joined back and censored.
    Tweets are dealt out by id before they are cut into words, so that words are counted where they
    are and only the counts, and the words listed, are shuffled.
    """
    worded = tweets.repartition("id").select("id", "day", "impact", strip_urls(F.col("text"), "full").alias("text"))
    words = textops.remove_stop_words(textops.tokenize(worded, keep=("id", "day", "impact")), stop)
    held = words.groupBy("day", "term", "id").agg(F.count("*").alias("n"), F.first("impact").alias("impact"))
    by_term = held.groupBy("day", "term").agg(F.sum("n").alias("used"), F.count("*").alias("holding"))
    sizes = tweets.groupBy("day").agg(F.count("*").alias("tweets"))
    score = F.round(F.col("used") * F.log(F.col("tweets") / F.col("holding")), 6)
    best_first = Window.partitionBy("day").orderBy(F.desc("score"), "term")
    top = by_term.join(sizes, "day").select("day", "term", score.alias("score"))
    top = top.withColumn("term_rank", F.row_number().over(best_first)).where(F.col("term_rank") <= terms)
    by_impact = Window.partitionBy("day", "term").orderBy(F.desc_nulls_last("impact"), "id")
    listed = held.drop("n").join(F.broadcast(top), ["day", "term"]).withColumn("tweet_rank", F.row_number().over(by_impact))
    listed = listed.where(F.col("tweet_rank") <= each)
    shown = textops.censor(tweets.select("id", "text").join(listed.select("id").distinct(), "id", "left_semi"), banned)
    return listed.join(shown.select("id", "censored"), "id").select(
        "day", "term_rank", "term", "score", "tweet_rank", "id", "censored", "impact"
    )


def daily_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Ten topic words for each day, each with the three tweets of greatest impact that use it."""
    stop = lexicons.stop_words(spark, folder)
    tweets = checkpointed(strongest_captures(raw_tweets(spark, folder), stop))
    return topics_by_day(tweets, stop, lexicons.banned_words(spark, folder))


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """For each hashtag the five others that most often share its tweets."""
    return hashtags.related_hashtags(raw_tweets(spark, folder))


def forecast_retweets(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2026, 3, 23, tzinfo=timezone.utc)
) -> DataFrame:
    """How often English tweets from ``cutoff`` on will be retweeted, judged by those before it."""
    return forecasts.forecast_retweets(forecasts.observed_tweets(raw_tweets(spark, folder)), cutoff)
