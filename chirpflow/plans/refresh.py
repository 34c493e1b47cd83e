"""Keeping the stored interaction graph up to date with new dumps.

A store is a folder of numbered versions, each with three tables: ``deleted``
(ids of all tweets ever reported as deleted), ``tweets`` (the replies and
retweets of all others, with the version that added them) and ``pairs``. A version is
moved into place when all three are written, so readers see either the old or
the new graph, and a batch that was stopped is simply applied again. Old
versions stay until whoever runs the store removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.scores import interaction_score
from chirpflow.operators.network import reactions
from chirpflow.sources import stages
from chirpflow.sources.tweets import deleted_tweets, parse_tweet_lines, raw_tweets, tweet_lines

EMPTY = {
    "deleted": "id long",
    "tweets": "kind string, id long, uid string, cid string, since int",
    "pairs": "uid string, cid string, rp_count long, rt_count long, intscore double",
}


def latest_version(spark: SparkSession, store: str) -> int:
    """The number of the newest version; 0 if there is none."""
    names = stages.list_children(spark, store)
    return max((int(n.removeprefix("version-")) for n in names if n.startswith("version-")), default=0)


def read_graph(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of the newest version; empty ones for a new store."""
    version = latest_version(spark, store)
    if not version:
        return {name: spark.createDataFrame([], schema) for name, schema in EMPTY.items()}
    return {name: stages.read_stage(spark, f"{store}/version-{version}/{name}") for name in EMPTY}


def apply_batch(spark: SparkSession, store: str, captures: DataFrame, deleted: DataFrame) -> DataFrame:
    """Add tweet captures and deletions to the graph in ``store``; returns its scored pairs.

    Batches may overlap, repeat and come in any order: replies and retweets count once, and a deleted
    tweet stays away even if it is captured again later. Only the counts of pairs that the batch touches
    are changed; the others are carried over.
    """
    before, version = read_graph(spark, store), latest_version(spark, store) + 1
    building = f"{store}/building-{uuid.uuid4().hex}"

    def written(name: str, rows: DataFrame) -> DataFrame:
        stages.write_stage(rows, f"{building}/{name}")
        return stages.read_stage(spark, f"{building}/{name}")

    gone = written("deleted", before["deleted"].union(deleted.select("id")).distinct())
    pair = [F.least("author", "target").alias("uid"), F.greatest("author", "target").alias("cid")]
    new = reactions(captures).select("kind", "id", *pair, F.lit(version).alias("since"))
    known = before["tweets"].union(new).groupBy("kind", "id", "uid", "cid").agg(F.min("since").alias("since"))
    tweets = written("tweets", known.join(gone, "id", "left_anti").select(*before["tweets"].columns))

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        of = lambda kind: F.when(F.col("kind") == kind, sign).otherwise(0).cast("long")
        return rows.select("uid", "cid", of("reply").alias("rp_count"), of("retweet").alias("rt_count"))

    added = tweets.where(F.col("since") == version)
    removed = before["tweets"].join(gone, "id", "left_semi")
    changed = before["pairs"].drop("intscore").union(counted(added, 1)).union(counted(removed, -1))
    pairs = changed.groupBy("uid", "cid").agg(F.sum("rp_count").alias("rp_count"), F.sum("rt_count").alias("rt_count"))
    scored = pairs.withColumn("intscore", interaction_score(F.col("rp_count"), F.col("rt_count")))
    written("pairs", scored.where("rp_count + rt_count > 0"))
    stages.rename(spark, building, f"{store}/version-{version}")
    return read_graph(spark, store)["pairs"]


def refresh_pair_scores(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The pairs of the raw tweets, brought up to date with the dump lines and the deletions in them."""
    store = store or stages.new_run_dir(spark, "graph-store")
    lines = tweet_lines(spark, folder)
    apply_batch(spark, store, raw_tweets(spark, folder), spark.createDataFrame([], EMPTY["deleted"]))
    return apply_batch(spark, store, parse_tweet_lines(lines), deleted_tweets(lines))
