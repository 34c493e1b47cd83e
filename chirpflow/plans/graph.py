"""The graph jobs: raw tweets to clean tables, scored user pairs and contact cells.

``run_graph_etl`` runs the stages in order, each reading the stored output of
the stages before it, and stores every stage under one run folder. Stages are
written to a staging folder and moved into place when complete, so a rerun
with the same folder after a stop reuses what finished and rebuilds the rest.

The functions taking ``(spark, folder)`` read the input tables
``raw_tweets`` and ``popular_tags`` from ``folder`` and are the registered
queries of this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.times import parse_tweet_time
from chirpflow.operators import export, interactions, scores, tweets
from chirpflow.sources import cells as cellsrc
from chirpflow.sources import lexicons, stages
from chirpflow.sources.tweets import malformed_tweet_lines, parse_tweet_lines, raw_tweets, tweet_lines

PAIR_KEY = ["uid", "cid"]

PAIR_FEATURE_COLUMNS = [
    "uid",
    "cid",
    "intscore",
    "uid_hash",
    "cid_hash",
    "rp_tw",
    "rt_tw",
    "abs_latest",
    "rp_htlist",
    "rt_htlist",
    "rt_twlist",
    "rp_twlist",
    "hscore",
]

# Each stored stage and the stages that it reads.
STAGE_INPUTS = {
    "valid_tweets": (),
    "tweets": ("valid_tweets",),
    "users": ("valid_tweets",),
    "reply_summary": ("tweets",),
    "retweet_summary": ("tweets",),
    "hashtag_bags": ("tweets",),
    "pair_features": ("tweets", "reply_summary", "retweet_summary", "hashtag_bags"),
    "contact_cells": ("pair_features",),
}

def _needed(stage: str) -> set[str]:
    return {stage}.union(*(_needed(s) for s in STAGE_INPUTS[stage]))


# ----------------------------------------------------------------------------
# Table builders (DataFrame in, DataFrame out)


def valid_tagged_tweets(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the graph filter, one per tweet id."""
    return tweets.dedup_tweets(tweets.filter_tagged_tweets(raw))


def build_tweets_table(raw: DataFrame) -> DataFrame:
    return tweets.clean_tweet_table(valid_tagged_tweets(raw))


def build_users_table(raw: DataFrame) -> DataFrame:
    return tweets.latest_profiles(tweets.user_sightings(valid_tagged_tweets(raw)))


def summary_table(clean: DataFrame, kind: str) -> DataFrame:
    return interactions.pair_summary(interactions.canonical_pairs(clean, kind))


def pair_features(
    clean: DataFrame,
    replies: DataFrame,
    retweets: DataFrame,
    bags: DataFrame,
    popular: DataFrame,
) -> DataFrame:
    """Scored pairs from the clean tweets, both summaries and the hashtag bags.

    The hashtag score is computed on the bare pair keys. The bags come last: a very
    active user's bag is far larger than a pair's histories, and stands in all of the user's pairs.
    """
    merged = interactions.merge_interactions(replies, retweets, with_lists=True)
    scored = scores.latest_contact(scores.interaction_score(merged), by="id")
    hs = scores.hashtag_score(merged.select(*PAIR_KEY), clean, popular)
    whole = scored.join(hs.select(*PAIR_KEY, "hscore"), PAIR_KEY, "left")
    return interactions.attach_hashtag_bags(whole, bags).select(*PAIR_FEATURE_COLUMNS)


def contact_cells(features: DataFrame) -> DataFrame:
    """One cell per user holding their contact list as a JSON array."""
    data = export.contact_json(features)
    return data.select(
        F.col("uid").alias("row_key"),
        F.lit(cellsrc.CELL_FAMILY).alias("family"),
        F.lit(cellsrc.CELL_QUALIFIER).alias("qualifier"),
        F.col("data").alias("value"),
    )


# ----------------------------------------------------------------------------
# The staged job


def graph_stages(
    spark: SparkSession,
    raw: DataFrame,
    popular: DataFrame,
    out_dir: str,
    until: str | None = None,
) -> dict[str, DataFrame]:
    """Run the stage ``until`` and those it needs under ``out_dir``; by default, all stages.

    Returns the stored tables by stage name. Each stage reads the stored tables
    of earlier stages, so lineage is cut at every stage boundary. The raw
    captures are validated and deduplicated once (``valid_tweets``); the clean
    tweet and users tables are both derived from that stage, so the raw table
    is shuffled by id only once. Up to ``contact_cells`` alone, the pair features are not
    stored: contact lists hold no hashtag bags, so Spark need not copy these into each pair.
    """
    if until is not None and until not in STAGE_INPUTS:
        raise ValueError(f"unknown stage {until!r}")
    wanted = _needed(until) if until else set(STAGE_INPUTS)
    path = {name: f"{out_dir.rstrip('/')}/{name}" for name in STAGE_INPUTS}
    done: dict[str, DataFrame] = {}

    def stage(name, build, writer=None):
        if name == "pair_features" and until == "contact_cells":
            done[name] = build()
        elif name in wanted:
            done[name] = stages.materialize(spark, path[name], build, writer)

    stage("valid_tweets", lambda: valid_tagged_tweets(raw))
    stage("tweets", lambda: tweets.clean_tweet_table(done["valid_tweets"]))
    stage("users", lambda: tweets.latest_profiles(tweets.user_sightings(done["valid_tweets"])))
    stage("reply_summary", lambda: summary_table(done["tweets"], "reply"))
    stage("retweet_summary", lambda: summary_table(done["tweets"], "retweet"))
    stage("hashtag_bags", lambda: interactions.user_hashtag_bags(done["tweets"]))
    stage(
        "pair_features",
        lambda: pair_features(
            done["tweets"],
            done["reply_summary"],
            done["retweet_summary"],
            done["hashtag_bags"],
            popular,
        ),
        stages.write_large_rows,
    )
    stage("contact_cells", lambda: contact_cells(done["pair_features"]), cellsrc.write_cells)
    return done


def run_graph_job(
    spark: SparkSession, raw: DataFrame, popular: DataFrame, out_dir: str
) -> DataFrame:
    """All graph stages into ``out_dir``; returns the stored contact cells."""
    return graph_stages(spark, raw, popular, out_dir)["contact_cells"]


# ----------------------------------------------------------------------------
# Registered queries: (spark, folder) -> DataFrame


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return raw_tweets(spark, folder), lexicons.popular_tags(spark, folder)


def _run(spark: SparkSession, folder: str, job: str, until: str) -> dict[str, DataFrame]:
    raw, popular = _inputs(spark, folder)
    return graph_stages(spark, raw, popular, stages.new_run_dir(spark, job), until)


def run_graph_etl(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every graph stage; the stored contact cells.

    With ``run_dir``, a run that was stopped goes on from its last finished
    stage when called again with the same folder and input.
    """
    raw, popular = _inputs(spark, folder)
    return run_graph_job(spark, raw, popular, run_dir or stages.new_run_dir(spark, "graph-etl"))


def run_dump_etl(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """From raw dump lines to the scored pairs, with every table on the way stored.

    Lines that are not tweet objects go to the ``quarantine`` table. Of the
    captures of a tweet the first by file and line counts. ``run_dir`` resumes as in
    ``run_graph_etl``.
    """
    run_dir = run_dir or stages.new_run_dir(spark, "dump-etl")
    lines = tweet_lines(spark, folder)
    stages.materialize(spark, f"{run_dir}/quarantine", lambda: malformed_tweet_lines(lines))
    captures = parse_tweet_lines(lines)
    # The surviving row is the smallest, and file and line are its first columns.
    stages.materialize(
        spark, f"{run_dir}/valid_tweets", lambda: valid_tagged_tweets(captures).drop("source_file", "line_no")
    )
    popular = lexicons.popular_tags(spark, folder)
    return graph_stages(spark, captures, popular, run_dir)["pair_features"]


def build_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "tweets", "tweets")["tweets"]


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "users", "users")["users"]


def reply_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "reply-summary", "reply_summary")["reply_summary"]


def retweet_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retweet-summary", "retweet_summary")["retweet_summary"]


def user_hashtag_bags(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "hashtag-bags", "hashtag_bags")["hashtag_bags"]


def build_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "pair-features", "pair_features")["pair_features"]


def export_contacts(spark: SparkSession, folder: str) -> DataFrame:
    cells = _run(spark, folder, "export-contacts", "contact_cells")["contact_cells"]
    return cells.select(F.col("row_key").alias("uid"), F.col("value").alias("data"))


def encode_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """The Base64 transport form of the pair features, stored beside them."""
    run = stages.new_run_dir(spark, "encoded-pairs")
    raw, popular = _inputs(spark, folder)
    done = graph_stages(spark, raw, popular, run, "pair_features")
    return stages.materialize(
        spark,
        f"{run}/pair_features_encoded",
        lambda: export.encode_pair_features(done["pair_features"]),
        stages.write_large_rows,
    )


# Lighter queries that compute their step in one plan, without stored stages.


def clean_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return build_tweets_table(raw_tweets(spark, folder))


def event_tweets(spark: SparkSession, folder: str, texts: bool = True, tags: bool | None = None) -> DataFrame:
    """The columns of the clean tweets that interactions need; without ``texts`` and ``tags``, only who met whom.

    Tags come with the texts unless asked for. Use one such table for all that is
    joined later: tables with other columns may keep another capture of a tweet.

    They are chosen before the tweets are deduplicated, so that nothing else is
    read or shuffled. The columns keep the order of the raw table, so the same
    capture of a tweet survives as in the full table.
    """
    wanted = [
        "id",
        "id_str",
        "created_at",
        "lang",
        *[F.col("text").alias("content")] * texts,
        F.col("user.id_str").alias("user_id_str"),
        *[tweets.hashtag_texts().alias("hashtags")] * (texts if tags is None else tags),
        F.col("in_reply_to_user_id_str").alias("replier_id_str"),
        F.col("retweeted_status.user.id_str").alias("org_auth_str"),
    ]
    narrow = tweets.filter_tagged_tweets(raw_tweets(spark, folder)).select(*wanted)
    return tweets.dedup_tweets(narrow).withColumn("created_at", parse_tweet_time(F.col("created_at")))


def filter_tagged_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.filter_tagged_tweets(raw_tweets(spark, folder))


def filter_text_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.filter_text_tweets(raw_tweets(spark, folder))


def dedup_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return valid_tagged_tweets(raw_tweets(spark, folder))


def flatten_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.flatten_tweets(raw_tweets(spark, folder))


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.normalize_times(raw_tweets(spark, folder).select("id", "created_at"))


def author_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.author_sightings(valid_tagged_tweets(raw_tweets(spark, folder)))


def retweeted_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.retweeted_sightings(valid_tagged_tweets(raw_tweets(spark, folder)))


def user_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return tweets.user_sightings(valid_tagged_tweets(raw_tweets(spark, folder)))


def canonical_reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.canonical_pairs(event_tweets(spark, folder), "reply")


def canonical_retweet_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.canonical_pairs(event_tweets(spark, folder), "retweet")


def reply_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.pair_counts(interactions.interacting_pairs(event_tweets(spark, folder, texts=False), "reply"))


def retweet_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.pair_counts(interactions.interacting_pairs(event_tweets(spark, folder, texts=False), "retweet"))


def _by_kind(spark: SparkSession, folder: str, op) -> DataFrame:
    clean = event_tweets(spark, folder)
    parts = [
        op(interactions.canonical_pairs(clean, kind)).select(F.lit(kind).alias("kind"), "*")
        for kind in ("reply", "retweet")
    ]
    return parts[0].unionByName(parts[1])


def pair_text_history(spark: SparkSession, folder: str) -> DataFrame:
    return _by_kind(spark, folder, interactions.pair_text_history)


def pair_hashtag_history(spark: SparkSession, folder: str) -> DataFrame:
    return _by_kind(spark, folder, interactions.pair_hashtag_history)


def latest_pair_tweet(spark: SparkSession, folder: str) -> DataFrame:
    return _by_kind(spark, folder, interactions.latest_pair_tweet)


def _counted(events: DataFrame) -> DataFrame:
    """``uid, cid, rp_count, rt_count`` of every pair; a kind without events is null."""
    replies, retweets = (
        interactions.pair_counts(interactions.interacting_pairs(events, kind)).withColumnRenamed("count", name)
        for kind, name in (("reply", "rp_count"), ("retweet", "rt_count"))
    )
    return replies.join(retweets, PAIR_KEY, "full")


def _merged(spark: SparkSession, folder: str, with_lists: bool = False) -> DataFrame:
    clean = event_tweets(spark, folder)
    return interactions.merge_interactions(
        summary_table(clean, "reply"), summary_table(clean, "retweet"), with_lists
    )


def merge_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).select(
        "uid", "cid", "rp_count", "rp_tw", "rp_ts", "rp_id", "rt_count", "rt_tw", "rt_ts", "rt_id"
    )


def interaction_score(spark: SparkSession, folder: str) -> DataFrame:
    return scores.interaction_score(_counted(event_tweets(spark, folder, texts=False))).select(
        "uid", "cid", "rp_count", "rt_count", "intscore"
    )


def top_interacting_pairs(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` pairs with the highest interaction score, ranked from 1."""
    scored = scores.interaction_score(_counted(event_tweets(spark, folder, texts=False)))
    weight = 2 * F.col("rp_count") + F.col("rt_count")
    order = [weight.desc(), F.col("uid").asc(), F.col("cid").asc()]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        "uid",
        "cid",
        "rp_count",
        "rt_count",
        "intscore",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def latest_contact_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return scores.latest_contact(_merged(spark, folder), by="id").select(
        "uid", "cid", "abs_latest", "picked"
    )


def latest_contact_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return scores.latest_contact(_merged(spark, folder), by="time").select(
        "uid", "cid", "abs_latest", "picked"
    )


def attach_hashtag_bags(spark: SparkSession, folder: str) -> DataFrame:
    clean = event_tweets(spark, folder, texts=False, tags=True)
    pairs = scores.interaction_score(_counted(clean)).select("uid", "cid", "rp_count", "rt_count")
    bags = interactions.user_hashtag_bags(clean)
    return interactions.attach_hashtag_bags(pairs, bags).select(
        "uid", "cid", "rp_count", "rt_count", "uid_hash", "cid_hash"
    )


def hashtag_score(spark: SparkSession, folder: str) -> DataFrame:
    popular = lexicons.popular_tags(spark, folder)
    clean = event_tweets(spark, folder, texts=False, tags=True)
    pairs = _counted(clean).select("uid", "cid")
    return scores.hashtag_score(pairs, clean, popular).select("uid", "cid", "m", "hscore")


def pair_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The pair features computed in one plan, without stored stages."""
    raw, popular = _inputs(spark, folder)
    clean = build_tweets_table(raw)
    return pair_features(
        clean,
        summary_table(clean, "reply"),
        summary_table(clean, "retweet"),
        interactions.user_hashtag_bags(clean),
        popular,
    )


def symmetrize_pairs(spark: SparkSession, folder: str) -> DataFrame:
    directed = export.symmetrize_pairs(
        pair_feature_table(spark, folder), ["intscore", "hscore", "abs_latest"]
    )
    return directed.select("user", "contact", "intscore", "hscore", "abs_latest")


def contact_index(spark: SparkSession, folder: str) -> DataFrame:
    return export.contact_index(pair_feature_table(spark, folder))


def contact_index_self_once(spark: SparkSession, folder: str) -> DataFrame:
    return export.contact_index(pair_feature_table(spark, folder), dedup_self=True)


def contact_index_string(spark: SparkSession, folder: str) -> DataFrame:
    return export.contact_index_string(_merged(spark, folder))


def contact_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return export.contact_arrays(_merged(spark, folder))


# Summaries for planning the export and following tag activity.


def user_contact_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct contacts and reply and retweet event totals, to find hubs."""
    return interactions.user_contact_degree(event_tweets(spark, folder, texts=False))


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and lower-cased hashtag: tweets carrying it and distinct authors."""
    return tweets.daily_hashtag_counts(clean_tweets(spark, folder))


def user_profile_history(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every screen name and description that a user had, and when; stored as a table."""
    valid = tweets.filter_tagged_tweets(raw_tweets(spark, folder))
    path = f"{run_dir or stages.new_run_dir(spark, 'profile-history')}/profile_history"
    return stages.materialize(spark, path, lambda: tweets.profile_history(tweets.user_sightings(valid)))
