"""Reply and retweet interactions between unordered user pairs.

An interaction event is a clean tweet with a counterpart: the user replied to,
or the original author of a retweet. The pair is ordered as strings, so
``uid <= cid`` and ``'10' < '9'``; self-interactions stay as ``uid = cid``.

A pair summary is built in one aggregation (one shuffle on ``(uid, cid)``)
rather than the three aggregations and three joins the same result would take
as separate steps. Lists keep structs until output, so delimiters are only
applied when the history strings are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {"reply": "replier_id_str", "retweet": "org_auth_str"}

# Delimiter between a pair's events in history strings.
EVENT_SEPARATOR = ":::"
# Delimiter between one event's hashtags.
TAG_SEPARATOR = ","

PAIR_KEY = ["uid", "cid"]

# The pairs of a user are shared by one task more for each so many hashtags in the user's bag.
# Each of these tasks gets the whole bag, so without a small limit the copies outgrow the tweets.
BAG_PART_TAGS = 1000
MOST_BAG_PARTS = 16


def canonical_pairs(tweets: DataFrame, kind: str) -> DataFrame:
    """Events of one kind: ``uid, cid, ts_tw, tweet, hashtags, tweet_id, casted_id``."""
    if kind not in KINDS:
        raise ValueError(f"unknown interaction kind {kind!r}")
    other = F.col(KINDS[kind])
    me = F.col("user_id_str")
    return tweets.filter(other.isNotNull()).select(
        F.least(me, other).alias("uid"),
        F.greatest(me, other).alias("cid"),
        F.col("created_at").alias("ts_tw"),
        F.col("content").alias("tweet"),
        "hashtags",
        F.col("id").alias("tweet_id"),
        F.col("id_str").try_cast("bigint").alias("casted_id"),
    )


def interacting_pairs(tweets: DataFrame, kind: str) -> DataFrame:
    """Only ``uid, cid`` of each event of one kind, for counting."""
    me, other = F.col("user_id_str"), F.col(KINDS[kind])
    return tweets.filter(other.isNotNull()).select(
        F.least(me, other).alias("uid"), F.greatest(me, other).alias("cid")
    )


def _latest() -> Column:
    """Greatest is latest: ``ts_tw`` (null last), then ``casted_id`` (null last), then ``tweet_id``."""
    return F.max(F.struct("ts_tw", "casted_id", "tweet_id", "tweet"))


def _ordered_events() -> Column:
    """All events sorted by ``ts_tw`` ascending (nulls first), then ``tweet_id``."""
    return F.array_sort(
        F.collect_list(F.struct("ts_tw", "tweet_id", "tweet", "hashtags"))
    )


def _text_history(events: Column) -> Column:
    return F.array_join(F.transform(events, lambda e: e["tweet"]), EVENT_SEPARATOR)


def _tag_history(events: Column) -> Column:
    return F.array_join(
        F.transform(events, lambda e: F.array_join(e["hashtags"], TAG_SEPARATOR)),
        EVENT_SEPARATOR,
    )


def pair_counts(events: DataFrame) -> DataFrame:
    """``uid, cid, count``: events per pair, both directions together."""
    return events.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("count"))


def pair_text_history(events: DataFrame) -> DataFrame:
    """``uid, cid, texts``: every event's text joined with ``:::`` in time order."""
    return events.groupBy(*PAIR_KEY).agg(_ordered_events().alias("_ev")).select(
        *PAIR_KEY, _text_history(F.col("_ev")).alias("texts")
    )


def pair_hashtag_history(events: DataFrame) -> DataFrame:
    """``uid, cid, tags``: each event's tags joined with ``,``, events with ``:::``."""
    return events.groupBy(*PAIR_KEY).agg(_ordered_events().alias("_ev")).select(
        *PAIR_KEY, _tag_history(F.col("_ev")).alias("tags")
    )


def latest_pair_tweet(events: DataFrame) -> DataFrame:
    """``uid, cid, tweet, ts_tw, tweet_id`` of each pair's newest event."""
    return events.groupBy(*PAIR_KEY).agg(_latest().alias("_l")).select(
        *PAIR_KEY,
        F.col("_l.tweet").alias("tweet"),
        F.col("_l.ts_tw").alias("ts_tw"),
        F.col("_l.tweet_id").alias("tweet_id"),
    )


def pair_summary(events: DataFrame) -> DataFrame:
    """Count, latest event and both histories per pair, in a single aggregation.

    Columns: ``uid, cid, count, tweet, ts_tw, tweet_id, tw_list, ht_list``.
    """
    agg = events.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("count"),
        _latest().alias("_l"),
        _ordered_events().alias("_ev"),
    )
    return agg.select(
        *PAIR_KEY,
        "count",
        F.col("_l.tweet").alias("tweet"),
        F.col("_l.ts_tw").alias("ts_tw"),
        F.col("_l.tweet_id").alias("tweet_id"),
        _text_history(F.col("_ev")).alias("tw_list"),
        _tag_history(F.col("_ev")).alias("ht_list"),
    )


def _side(summary: DataFrame, prefix: str, with_lists: bool) -> DataFrame:
    cols = [
        *PAIR_KEY,
        F.col("count").alias(f"{prefix}_count"),
        F.col("tweet").alias(f"{prefix}_tw"),
        F.col("ts_tw").alias(f"{prefix}_ts"),
        F.col("tweet_id").alias(f"{prefix}_id"),
    ]
    if with_lists:
        cols += [
            F.col("tw_list").alias(f"{prefix}_twlist"),
            F.col("ht_list").alias(f"{prefix}_htlist"),
        ]
    return summary.select(*cols)


def merge_interactions(
    replies: DataFrame, retweets: DataFrame, with_lists: bool = False
) -> DataFrame:
    """Full outer join of the two summaries: one row per pair with either contact.

    Both summaries come out of an aggregation on ``(uid, cid)``, so when they
    are planned together the join reuses that partitioning. Columns:
    ``uid, cid, rp_count, rp_tw, rp_ts, rp_id, rt_count, rt_tw, rt_ts, rt_id``
    (plus ``rp_twlist, rp_htlist, rt_twlist, rt_htlist`` with ``with_lists``).
    """
    return _side(replies, "rp", with_lists).join(
        _side(retweets, "rt", with_lists), PAIR_KEY, "full"
    )


def user_hashtag_bags(tweets: DataFrame) -> DataFrame:
    """``user_id_str, hash``: all hashtags of a user's clean tweets in time order.

    Tweets are ordered by ``created_at`` (nulls first) then ``id``; each
    tweet's tags keep their order, case and repeats.
    """
    agg = tweets.groupBy("user_id_str").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "hashtags"))).alias("_t")
    )
    return agg.select(
        "user_id_str", F.flatten(F.transform(F.col("_t"), lambda t: t["hashtags"])).alias("hash")
    )


def _bag_parts(tags: Column) -> Column:
    """Into how many parts the pairs of a user with so many hashtags are divided."""
    return F.least(F.lit(MOST_BAG_PARTS), 1 + F.floor(F.coalesce(tags, F.lit(0)) / BAG_PART_TAGS)).cast("int")


def bag_copies(bags: DataFrame) -> DataFrame:
    """``user_id_str, hash, part``: each bag once for every part of its user's pairs."""
    return bags.select("user_id_str", "hash", F.explode(F.sequence(F.lit(0), _bag_parts(F.size("hash")) - 1)).alias("part"))


def attach_hashtag_bags(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Adds ``uid_hash`` and ``cid_hash``: the bag of each end's own user, or null.

    The smaller of a pair's two bags is attached first and the larger one last, so no row is
    shuffled with a large bag in it. A large bag is sent to several tasks, which share the
    pairs of its user.
    """
    sized = pairs
    for end in ("uid", "cid"):
        tags = bags.select(F.col("user_id_str").alias(end), F.size("hash").alias(f"_{end}_tags"))
        sized = sized.join(tags, end, "left")
    uid_larger = F.coalesce("_uid_tags", F.lit(0)) > F.coalesce("_cid_tags", F.lit(0))
    ends = sized.select(
        *pairs.columns,
        uid_larger.alias("_uid_larger"),
        F.when(uid_larger, F.col("cid")).otherwise(F.col("uid")).alias("_small"),
        F.when(uid_larger, F.col("uid")).otherwise(F.col("cid")).alias("_large"),
        _bag_parts(F.greatest("_uid_tags", "_cid_tags")).alias("_parts"),
    ).withColumn("_part", F.pmod(F.xxhash64("_small"), F.col("_parts")).cast("int"))
    small = bags.select(F.col("user_id_str").alias("_small"), F.col("hash").alias("_small_hash"))
    large = bag_copies(bags).toDF("_large", "_large_hash", "_part")
    return ends.join(small, "_small", "left").join(large, ["_large", "_part"], "left").select(
        *pairs.columns,
        F.when(F.col("_uid_larger"), F.col("_large_hash")).otherwise(F.col("_small_hash")).alias("uid_hash"),
        F.when(F.col("_uid_larger"), F.col("_small_hash")).otherwise(F.col("_large_hash")).alias("cid_hash"),
    )


def user_contact_degree(tweets: DataFrame) -> DataFrame:
    """``uid, contacts, reply_events, retweet_events`` for every user in a pair.

    ``contacts`` counts the user's distinct pairs (a self-pair counts once);
    the event totals sum the reply and retweet events of those pairs. Each
    tweet yields its reply and retweet event in one pass over the table, pairs
    are counted in one aggregation, and each pair is then seen from both of its
    ends. Both aggregations combine map-side, so a heavy user reaches the final
    shuffle as one partial row per task.
    """
    me = F.col("user_id_str")

    def event(kind: str, rp: int, rt: int) -> Column:
        other = F.col(KINDS[kind])
        return F.when(
            other.isNotNull(),
            F.struct(
                F.least(me, other).alias("uid"),
                F.greatest(me, other).alias("cid"),
                F.lit(rp).alias("rp"),
                F.lit(rt).alias("rt"),
            ),
        )

    both = F.array(event("reply", 1, 0), event("retweet", 0, 1))
    events = tweets.select(F.inline(F.filter(both, lambda e: e.isNotNull())))
    pairs = events.groupBy(*PAIR_KEY).agg(F.sum("rp").alias("rp"), F.sum("rt").alias("rt"))

    def end(user: str) -> Column:
        return F.struct(F.col(user).alias("user"), "rp", "rt")

    ends = F.when(F.col("uid") == F.col("cid"), F.array(end("uid"))).otherwise(
        F.array(end("uid"), end("cid"))
    )
    return (
        pairs.select(F.inline(ends))
        .groupBy(F.col("user").alias("uid"))
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.sum("rp").alias("reply_events"),
            F.sum("rt").alias("retweet_events"),
        )
    )
