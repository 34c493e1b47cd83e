"""Hashtags that belong together, and hashtags that are catching on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.times import epoch_seconds, parse_tweet_time
from chirpflow.operators.tweets import filter_tagged_tweets, hashtag_texts

SLOT_SECONDS = 6 * 3600
SLOTS = 4  # slots of a 24-hour window; a window starts with every slot


def folded_tags() -> Column:
    """A capture's different hashtags in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.transform(hashtag_texts(), F.lower)))


def related_hashtags(raw: DataFrame, most: int = 5, least: int = 2) -> DataFrame:
    """``tag, rank, related, together, score``: the ``most`` hashtags tied most closely to each one.

    ``score`` is the share of tweets with both among those with either; ties need ``least``
    tweets with both. Pairs are formed within one tweet's few hashtags and counted
    before they are shuffled, so a tag that everybody uses costs one row per pair and task.
    """
    captures = filter_tagged_tweets(raw).select("id", folded_tags().alias("tags"))
    tweets = captures.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    single = tweets.select(F.explode("tags").alias("tag"), "tags")
    used = single.groupBy("tag").agg(F.count("*").alias("used"))
    pairs = single.select("tag", F.explode(F.filter("tags", lambda t: t > F.col("tag"))).alias("related"))
    pairs = pairs.groupBy("tag", "related").agg(F.count("*").alias("together")).where(F.col("together") >= least)
    for end in ("tag", "related"):
        pairs = pairs.join(used.withColumnsRenamed({"tag": end, "used": f"used_{end}"}), end)
    score = F.col("together") / (F.col("used_tag") + F.col("used_related") - F.col("together"))
    ends = F.array(*(F.struct(F.col(a).alias("tag"), F.col(b).alias("related")) for a, b in (("tag", "related"), ("related", "tag"))))
    listed = pairs.select("together", score.alias("score"), F.inline(ends))
    closest = Window.partitionBy("tag").orderBy(F.desc("score"), F.desc("together"), "related")
    ranked = listed.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= most)
    return ranked.select("tag", "rank", "related", "together", "score")


def tag_activity(raw: DataFrame) -> DataFrame:
    """``slot, tag, author``: who used which hashtag in which six hours since 1970, each once.

    All that trends need, and far smaller than the captures.
    """
    slot = F.floor(epoch_seconds(parse_tweet_time(F.col("created_at"))) / SLOT_SECONDS)
    used = filter_tagged_tweets(raw).select(slot.alias("slot"), F.explode(folded_tags()).alias("tag"), F.col("user.id_str").alias("author"))
    return used.where("slot is not null").distinct()


def trending_hashtags(activity: DataFrame, most: int = 10) -> DataFrame:
    """``window_start, rank, tag, authors, before, rise``: per 24-hour window the tags that gained the most authors.

    ``activity`` may repeat rows. Each author's slots of a tag are turned into the windows that hold
    them, each once, so distinct authors are plain counts and no tag's authors are gathered.
    """
    slots = activity.groupBy("tag", "author").agg(F.collect_set("slot").alias("slots"))
    windows = F.array_distinct(F.flatten(F.transform("slots", lambda s: F.sequence(s - (SLOTS - 1), s))))
    authors = slots.select("tag", F.explode(windows).alias("first")).groupBy("tag", "first").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    now = F.struct("first", F.col("n").alias("authors"), none.alias("before"))
    later = F.struct((F.col("first") + SLOTS).alias("first"), none.alias("authors"), F.col("n").alias("before"))
    both = authors.select("tag", F.inline(F.array(now, later))).groupBy("first", "tag")
    counted = both.agg(F.sum("authors").alias("authors"), F.sum("before").alias("before"))
    rising = counted.withColumn("rise", F.col("authors") - F.col("before")).where("rise > 0")
    ranked = rising.withColumn("rank", F.row_number().over(Window.partitionBy("first").orderBy(F.desc("rise"), "tag")))
    start = F.timestamp_seconds(F.col("first") * SLOT_SECONDS).alias("window_start")
    return ranked.where(F.col("rank") <= most).select(start, "rank", "tag", "authors", "before", "rise")
