"""Pair scores: interaction volume, shared hashtags and the latest contact.

The hashtag score never compares two collected bags. It works on per-user tag
counts: each pair is expanded only by the distinct tags of the end that has
fewer of them and matched against the other end's counts with an equi-join on
``(user, tag)``. A heavy account therefore never multiplies its whole tag set
by all of its pairs, and no pairs are formed inside a tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.scores import hashtag_score as hashtag_score_expr
from chirpflow.functions.scores import interaction_score as interaction_score_expr

PAIR_KEY = ["uid", "cid"]


def interaction_score(pairs: DataFrame) -> DataFrame:
    """Counts with a missing side as 0, and ``intscore = ln(1 + 2 rp + rt)``."""
    return (
        pairs.withColumn("rp_count", F.coalesce(F.col("rp_count"), F.lit(0).cast("bigint")))
        .withColumn("rt_count", F.coalesce(F.col("rt_count"), F.lit(0).cast("bigint")))
        .withColumn("intscore", interaction_score_expr(F.col("rp_count"), F.col("rt_count")))
    )


def user_tag_counts(tweets: DataFrame, popular: DataFrame) -> DataFrame:
    """``user, tag, n`` per lower-cased non-popular tag, plus one ``tag = null`` row
    for users whose tweets carry no such tag, so every user with a bag appears."""
    tags = tweets.select(
        F.col("user_id_str").alias("user"), F.explode_outer("hashtags").alias("_t")
    ).withColumn("_lt", F.lower(F.col("_t")))
    pop = popular.select(F.col("tag").alias("_pop"))
    kept = tags.join(pop, F.col("_lt") == F.col("_pop"), "left").select(
        "user", F.when(F.col("_pop").isNull(), F.col("_lt")).alias("tag")
    )
    return kept.groupBy("user", "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_overlap(pairs: DataFrame, tweets: DataFrame, popular: DataFrame) -> DataFrame:
    """``uid, cid, m`` for each pair: the summed counts of shared non-popular tags.

    ``m`` is 0 when both users have a bag but share nothing, and null when
    either user has no clean tweet. A self-pair counts each tag twice.
    """
    counts = user_tag_counts(tweets, popular)
    kept = counts.filter(F.col("tag").isNotNull())
    ntags = counts.groupBy("user").agg(F.count("tag").alias("k"))
    sized = (
        pairs.select(*PAIR_KEY)
        .join(ntags.select(F.col("user").alias("uid"), F.col("k").alias("_ku")), "uid", "left")
        .join(ntags.select(F.col("user").alias("cid"), F.col("k").alias("_kc")), "cid", "left")
        .withColumn("_both", F.col("_ku").isNotNull() & F.col("_kc").isNotNull())
    )
    small_is_cid = F.col("_kc") < F.col("_ku")
    expand = sized.filter("_both").select(
        *PAIR_KEY,
        F.when(small_is_cid, F.col("cid")).otherwise(F.col("uid")).alias("_s"),
        F.when(small_is_cid, F.col("uid")).otherwise(F.col("cid")).alias("_o"),
    )
    mine = kept.select(F.col("user").alias("_s"), "tag", F.col("n").alias("_ns"))
    theirs = kept.select(F.col("user").alias("_o"), "tag", F.col("n").alias("_no"))
    shared = (
        expand.join(mine, "_s")
        .join(theirs, ["_o", "tag"])
        .select(*PAIR_KEY, F.lit(True).alias("_both"), (F.col("_ns") + F.col("_no")).alias("_v"))
    )
    # Every pair contributes a zero row, so one aggregation both sums the shared
    # counts and keeps pairs without any shared tag.
    zero = sized.select(*PAIR_KEY, "_both", F.lit(0).cast("bigint").alias("_v"))
    total = zero.unionByName(shared).groupBy(*PAIR_KEY).agg(
        F.bool_and("_both").alias("_both"), F.sum("_v").alias("_m")
    )
    return total.select(*PAIR_KEY, F.when(F.col("_both"), F.col("_m")).alias("m"))


def hashtag_score(pairs: DataFrame, tweets: DataFrame, popular: DataFrame) -> DataFrame:
    """``uid, cid, m, hscore`` with ``hscore = 1 + ln(m - 9)`` above 10, else 1."""
    return hashtag_overlap(pairs, tweets, popular).withColumn(
        "hscore", hashtag_score_expr(F.col("m"))
    )


def latest_contact(pairs: DataFrame, by: str = "id") -> DataFrame:
    """Adds ``abs_latest`` and ``picked``: the newer of the latest reply and retweet.

    A side exists when its latest tweet id is set; with one side only, that
    side wins. With both, ``by="id"`` lets the reply win only when its tweet id
    is larger; ``by="time"`` compares times first (a null time is older than
    any) and falls back to the id rule on a tie.
    """
    has_rp = F.col("rp_id").isNotNull()
    has_rt = F.col("rt_id").isNotNull()
    reply_by_id = F.col("rp_id") > F.col("rt_id")
    if by == "id":
        reply_wins = reply_by_id
    elif by == "time":
        rp_ts, rt_ts = F.col("rp_ts"), F.col("rt_ts")
        newer_rp = (rp_ts > rt_ts) | (rp_ts.isNotNull() & rt_ts.isNull())
        newer_rt = (rt_ts > rp_ts) | (rt_ts.isNotNull() & rp_ts.isNull())
        reply_wins = F.when(newer_rp, True).when(newer_rt, False).otherwise(
            F.coalesce(reply_by_id, F.lit(False))
        )
    else:
        raise ValueError(f"unknown rule {by!r}; use 'id' or 'time'")
    picked = (
        F.when(has_rp & ~has_rt, F.lit("reply"))
        .when(has_rt & ~has_rp, F.lit("retweet"))
        .when(F.coalesce(reply_wins, F.lit(False)), F.lit("reply"))
        .otherwise(F.lit("retweet"))
    )
    return pairs.withColumn("picked", picked).withColumn(
        "abs_latest",
        F.when(F.col("picked") == "reply", F.col("rp_tw")).otherwise(F.col("rt_tw")),
    )
