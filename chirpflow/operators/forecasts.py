"""How often new tweets will be retweeted."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.times import epoch_seconds, parse_tweet_time
from chirpflow.operators.tweets import filter_text_tweets


def observed_tweets(raw: DataFrame) -> DataFrame:
    """``id, epoch, author, audience, actual``: each English tweet with a readable time, over all its captures.

    ``audience`` is the order of magnitude (base e) of the author's followers.
    """
    followers = F.max("user.followers_count")
    seen = filter_text_tweets(raw).groupBy("id").agg(
        epoch_seconds(F.min(parse_tweet_time(F.col("created_at")))).alias("epoch"),
        F.min("user.id_str").alias("author"),
        F.floor(F.log1p(F.greatest(followers, F.lit(0)).cast("double"))).alias("audience"),
        F.max("retweet_count").alias("most"),
    )
    return seen.where("epoch is not null").withColumn("actual", F.when(F.col("most") >= 0, F.col("most"))).drop("most")


def forecast_retweets(tweets: DataFrame, cutoff: datetime, familiar: int = 20) -> DataFrame:
    """``id, predicted, actual`` of the tweets from ``cutoff`` on, learned from those before it.

    The forecast is the median of the author's earlier tweets if there are ``familiar`` or more of
    them, else that of authors with as many followers, else that of all. With no
    earlier tweet it is 0. Medians come from counts of equal values, which
    combine before the shuffle, so they are exact and the same on every run.
    """
    limit = int(cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc).timestamp())
    known = tweets.where((F.col("epoch") < limit) & F.col("actual").isNotNull())
    middle = F.median("actual")
    authors = known.groupBy("author").agg(middle.alias("own"), F.count("*").alias("n")).where(F.col("n") >= familiar).drop("n")
    audiences = known.groupBy("audience").agg(middle.alias("alike"))
    new = tweets.where(F.col("epoch") >= limit).join(authors, "author", "left").join(audiences, "audience", "left")
    overall = known.agg(middle).scalar()
    return new.select("id", F.coalesce("own", "alike", overall, F.lit(0.0)).alias("predicted"), "actual")
