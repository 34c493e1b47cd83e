"""Tweet validation, deduplication, flattening, profile sightings and daily tag counts.

Validation only checks presence: empty and blank strings pass, and a null
``user`` or ``entities`` struct fails because its fields are then null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.times import epoch_seconds, parse_tweet_time

# Languages kept for the graph jobs, matched case-sensitively ("in" is a
# literal language code).
GRAPH_LANGS = ("en", "ar", "fr", "in", "pt", "es", "tr", "ja")
# Language kept for the text jobs.
TEXT_LANGS = ("en",)

_REQUIRED = ("id", "id_str", "user.id", "user.id_str", "text", "created_at")


def _required_present(drop_empty: bool) -> F.Column:
    cond = F.lit(True)
    for name in _REQUIRED:
        cond = cond & F.col(name).isNotNull()
    if drop_empty:
        cond = cond & (F.col("text") != "") & (F.col("created_at") != "")
    return cond


def filter_tagged_tweets(
    raw: DataFrame, langs: Sequence[str] = GRAPH_LANGS, drop_empty: bool = False
) -> DataFrame:
    """Rows fit for the graph jobs: listed language, ids, text, time, a hashtag."""
    tags = F.col("entities.hashtags")
    return raw.filter(
        F.col("lang").isin(list(langs))
        & _required_present(drop_empty)
        & tags.isNotNull()
        & (F.size(tags) > 0)
    )


def filter_text_tweets(
    raw: DataFrame, langs: Sequence[str] = TEXT_LANGS, drop_empty: bool = False
) -> DataFrame:
    """Rows fit for the text jobs: listed language, ids, text and time present."""
    return raw.filter(F.col("lang").isin(list(langs)) & _required_present(drop_empty))


def dedup_tweets(raw: DataFrame, key: str = "id") -> DataFrame:
    """One whole row per ``key``: the first when ordered by all other columns.

    The choice is a min over the row, an aggregate that Spark combines
    map-side, so repeated captures of one id shrink before the shuffle even if
    one id were a large share of the input.
    """
    others = [c for c in raw.columns if c != key]
    return raw.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in others]
    ).select(*raw.columns)


def hashtag_texts() -> F.Column:
    texts = F.transform(F.col("entities.hashtags"), lambda h: h["text"])
    return F.filter(texts, lambda t: t.isNotNull())


def flatten_tweets(raw: DataFrame) -> DataFrame:
    """Author, reply target, retweet origin and hashtag texts lifted out; nothing parsed."""
    tags = hashtag_texts()
    return raw.select(
        "id",
        "id_str",
        "lang",
        "text",
        "created_at",
        F.col("user.id").alias("user_id"),
        F.col("user.id_str").alias("user_id_str"),
        F.col("in_reply_to_user_id").alias("replier_user_id"),
        F.col("in_reply_to_user_id_str").alias("replier_id_str"),
        F.col("retweeted_status.id_str").alias("retweet_id_str"),
        F.col("retweeted_status.user.id_str").alias("org_auth_str"),
        tags.alias("hashtags"),
        F.array_join(tags, ",").alias("tag_text"),
    )


def normalize_times(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Adds ``ts`` (timestamp, null if unparseable) and ``epoch`` (seconds)."""
    ts = parse_tweet_time(F.col(column))
    return df.withColumn("ts", ts).withColumn("epoch", epoch_seconds(F.col("ts")))


def clean_tweet_table(valid: DataFrame) -> DataFrame:
    """The clean tweet table from validated, deduplicated raw rows."""
    return valid.select(
        "id",
        "id_str",
        F.col("user.id").alias("user_id"),
        F.col("user.id_str").alias("user_id_str"),
        F.col("text").alias("content"),
        hashtag_texts().alias("hashtags"),
        F.col("in_reply_to_user_id").alias("replier_user_id"),
        F.col("in_reply_to_user_id_str").alias("replier_id_str"),
        "retweeted_status",
        F.col("retweeted_status.id_str").alias("retweet_id_str"),
        F.col("retweeted_status.user.id_str").alias("org_auth_str"),
        parse_tweet_time(F.col("created_at")).alias("created_at"),
    )


def author_sightings(valid: DataFrame) -> DataFrame:
    """One profile sighting per tweet, for its author."""
    return valid.select(
        F.col("user.id_str").alias("user_id_str"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.description").alias("description"),
        F.col("id_str").alias("tweet_id_str"),
        parse_tweet_time(F.col("created_at")).alias("ts"),
    )


def retweeted_sightings(valid: DataFrame) -> DataFrame:
    """One sighting per retweet for the original author, with the retweet's time.

    The tweet id is the original's; a null nested user id is kept as a null user.
    """
    rs = F.col("retweeted_status")
    return valid.filter(rs.isNotNull() & rs["user"].isNotNull()).select(
        rs["user"]["id_str"].alias("user_id_str"),
        rs["user"]["screen_name"].alias("screen_name"),
        rs["user"]["description"].alias("description"),
        rs["id_str"].alias("tweet_id_str"),
        parse_tweet_time(F.col("created_at")).alias("ts"),
    )


def user_sightings(valid: DataFrame) -> DataFrame:
    """All sightings: authors followed by original authors of retweets."""
    return author_sightings(valid).unionByName(retweeted_sightings(valid))


def sighting_rank(df: DataFrame) -> F.Column:
    """Orderable struct: the greatest is the best sighting of a user.

    Latest ``ts`` first with null last, then the larger numeric tweet id
    (unreadable last), then the larger screen name and description (nulls last).
    """
    return F.struct(
        F.col("ts"),
        F.col("tweet_id_str").try_cast("bigint"),
        F.col("screen_name"),
        F.col("description"),
        F.col("tweet_id_str"),
    )


def latest_profiles(sightings: DataFrame) -> DataFrame:
    """Each user's best sighting; a null user id counts as one user.

    A max aggregate instead of a window: it is combined map-side, so a very
    active account is reduced to one row per task before the shuffle.
    """
    best = sightings.groupBy("user_id_str").agg(F.max(sighting_rank(sightings)).alias("_best"))
    return best.select(
        "user_id_str",
        F.col("_best.screen_name").alias("screen_name"),
        F.col("_best.description").alias("description"),
        F.col("_best.tweet_id_str").alias("tweet_id_str"),
        F.col("_best.ts").alias("ts"),
    )


def profile_history(sightings: DataFrame) -> DataFrame:
    """``user_id_str, screen_name, description, valid_from, valid_to``: each version of a profile and its period.

    A version lasts until the next one is seen; the last has no end. Sightings without a user
    or time are left out, and of several at one time the best counts. Each user's
    days are first reduced to their changes, so a very active account is
    spread over its days and only its changes meet in one place.
    """
    known = sightings.where("user_id_str is not null and ts is not null")
    best = known.groupBy("user_id_str", "ts").agg(F.max(sighting_rank(known)).alias("_best"))
    seen = best.select("user_id_str", "ts", F.struct("_best.screen_name", "_best.description").alias("profile"))

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag("profile").over(Window.partitionBy("user_id_str", *within).orderBy("ts"))
        return rows.withColumn("before", before).where(~F.col("profile").eqNullSafe(F.col("before"))).drop("before")

    daily = changes(seen.withColumn("day", F.floor(epoch_seconds(F.col("ts")) / 86400)), "day").drop("day")
    following = F.lead("ts").over(Window.partitionBy("user_id_str").orderBy("ts"))
    return changes(daily).select("user_id_str", "profile.*", F.col("ts").alias("valid_from"), following.alias("valid_to"))


def daily_hashtag_counts(clean: DataFrame) -> DataFrame:
    """``day, tag, tweets, users``: per UTC day and lower-cased tag of the clean tweets.

    A tweet counts once per tag however often (and in whatever case) it carries
    it; ``users`` counts distinct authors. Tweets without a parsed time fall on
    a null day. Counting goes through ``(day, tag, user)`` first, so a popular
    tag never gathers its users into one distinct set: both aggregations
    combine map-side and the last shuffle moves one row per tag and task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("created_at")) / 86400).cast("int"))
    tags = F.array_distinct(F.transform(F.col("hashtags"), lambda t: F.lower(t)))
    per_user = (
        clean.select(day.alias("day"), "user_id_str", F.explode(tags).alias("tag"))
        .groupBy("day", "tag", "user_id_str")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("day", "tag").agg(
        F.sum("n").alias("tweets"), F.count(F.lit(1)).alias("users")
    )
