"""Streaming forms of the tweet jobs, run with Structured Streaming.

Each job reads tweet captures as a file stream, validates them and drops
repeated tweet ids with a streaming ``dropDuplicates`` on ``id``: the state
store remembers every id seen, so a repeat arriving in a later batch is
dropped too. Progress lives in the checkpoint folder, and a restart resumes
from the last committed batch. Seen-id state grows with the number of
distinct ids; on a cluster, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it spills to disk.

- ``stream_clean_tweets`` appends to the clean tweet table through the file
  sink, whose commit log makes every batch land exactly once.
- ``stream_text_features`` computes the batch text features in
  ``foreachBatch`` and stores each batch as its own folder, written to a
  staging folder and moved into place; a replayed batch finds its folder
  complete and is skipped.
- ``stream_latest_profiles`` merges each batch's best profile sightings into
  the users table: every batch writes a new complete version, the merge of the
  previous version and the batch, and readers take the newest version.
- ``stream_tag_activity`` stores who used which hashtag when, batch by batch; trends
  are counted from it, so late tweets and repeats need no state.

``run_*`` functions process everything available and then stop
(``availableNow``), which is also how a scheduled incremental run works.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import hashtags, tweets
from chirpflow.plans.text import TEXT_FEATURE_COLUMNS, text_feature_table, text_rows
from chirpflow.schemas import SIGHTING_SCHEMA, TEXT_FEATURE_SCHEMA, TWEET_SCHEMA
from chirpflow.sources import lexicons, stages

BATCH_PREFIX = "batch-"
VERSION_PREFIX = "version-"
ACTIVITY_SCHEMA = "slot long, tag string, author string"


def one_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream source lists a folder or a glob; a single file is given as
    a glob with one name.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_tweet_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tweet captures from Parquet files arriving under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_available(query) -> None:
    query.awaitTermination()


def stream_clean_tweets(stream: DataFrame, table: str, checkpoint: str):
    """Start appending the clean tagged tweets of ``stream`` to ``table``."""
    valid = tweets.filter_tagged_tweets(stream).dropDuplicates(["id"])
    clean = tweets.clean_tweet_table(valid)
    return (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_PREFIX}{batch_id:012d}"


def stream_text_features(
    stream: DataFrame, stop: DataFrame, banned: DataFrame, table: str, checkpoint: str
):
    """Start storing the text features of ``stream``'s English tweets in ``table``."""
    rows = text_rows(stream).dropDuplicates(["id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stages.materialize(
            spark, _batch_folder(table, batch_id), lambda: text_feature_table(batch, stop, banned)
        )

    return (
        rows.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_batch_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """All committed batch folders of ``table`` as one DataFrame."""
    parts = [
        f"{table}/{name}"
        for name in stages.list_children(spark, table)
        if name.startswith(BATCH_PREFIX) and ".staging-" not in name
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def _versions(spark: SparkSession, table: str) -> list[str]:
    return [
        name
        for name in stages.list_children(spark, table)
        if name.startswith(VERSION_PREFIX)
        and ".staging-" not in name
        and stages.is_complete(spark, f"{table}/{name}")
    ]


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a versioned table (empty users if none)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], SIGHTING_SCHEMA)
    return spark.read.parquet(f"{table}/{versions[-1]}")


def stream_latest_profiles(stream: DataFrame, table: str, checkpoint: str):
    """Start merging the best profile sightings of ``stream`` into ``table``."""
    valid = tweets.filter_tagged_tweets(stream).dropDuplicates(["id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{table}/{VERSION_PREFIX}{batch_id:012d}"
        if stages.is_complete(spark, target):
            return
        earlier = [v for v in _versions(spark, table) if v < posixpath.basename(target)]
        arriving = tweets.latest_profiles(tweets.user_sightings(batch))

        def build() -> DataFrame:
            if not earlier:
                return arriving
            current = spark.read.parquet(f"{table}/{earlier[-1]}")
            return tweets.latest_profiles(current.unionByName(arriving))

        stages.materialize(spark, target, build)

    return (
        valid.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_tag_activity(stream: DataFrame, table: str, checkpoint: str):
    """Start storing who used which hashtag in which six hours in ``table``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        stages.materialize(batch.sparkSession, _batch_folder(table, batch_id), lambda: hashtags.tag_activity(batch))

    return (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------------------------------
# Run to completion over a source folder or glob


def run_clean_tweets(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    table = f"{out_dir}/tweets"
    query = stream_clean_tweets(
        read_tweet_stream(spark, source, max_files_per_trigger), table, f"{out_dir}/_progress"
    )
    _run_available(query)
    return spark.read.parquet(table)


def run_text_features(
    spark: SparkSession,
    source: str,
    stop: DataFrame,
    banned: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    table = f"{out_dir}/text_features"
    query = stream_text_features(
        read_tweet_stream(spark, source, max_files_per_trigger),
        stop,
        banned,
        table,
        f"{out_dir}/_progress",
    )
    _run_available(query)
    return read_batch_table(spark, table, TEXT_FEATURE_SCHEMA).select(*TEXT_FEATURE_COLUMNS)


def run_latest_profiles(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    table = f"{out_dir}/users"
    query = stream_latest_profiles(
        read_tweet_stream(spark, source, max_files_per_trigger), table, f"{out_dir}/_progress"
    )
    _run_available(query)
    return read_latest_version(spark, table)


def run_trending_hashtags(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    table = f"{out_dir}/tag_activity"
    query = stream_tag_activity(
        read_tweet_stream(spark, source, max_files_per_trigger), table, f"{out_dir}/_progress"
    )
    _run_available(query)
    return hashtags.trending_hashtags(read_batch_table(spark, table, ACTIVITY_SCHEMA))


# ----------------------------------------------------------------------------
# Registered queries. Called again with the same ``run_dir``, each goes on from its last
# finished batch; without one it starts afresh.


def _source(folder: str) -> str:
    return one_file_glob(f"{folder}/raw_tweets.parquet")


def stream_build_tweets(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The clean tweet table, maintained by a stream over ``raw_tweets``."""
    return run_clean_tweets(spark, _source(folder), run_dir or stages.new_run_dir(spark, "stream-tweets"))


def stream_text_feature_table(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The text feature table, maintained by a stream over ``raw_tweets``."""
    return run_text_features(
        spark,
        _source(folder),
        lexicons.stop_words(spark, folder),
        lexicons.banned_words(spark, folder),
        run_dir or stages.new_run_dir(spark, "stream-text"),
    )


def upsert_latest_profiles(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The users table, merged batch by batch from a stream over ``raw_tweets``."""
    users = run_latest_profiles(spark, _source(folder), run_dir or stages.new_run_dir(spark, "stream-users"))
    return users.select(*[F.col(f.name) for f in SIGHTING_SCHEMA.fields])


def trending_hashtags(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per 24-hour window the ten hashtags that gained the most users, from a stream over ``raw_tweets``."""
    return run_trending_hashtags(spark, _source(folder), run_dir or stages.new_run_dir(spark, "stream-trends"))
