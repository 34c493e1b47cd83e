"""Steps that must stay small when the tables grow: what is stored, shuffled and sent to the driver."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import communities, interactions
from chirpflow.plans import graph, topics
from chirpflow.sources import stages
from tests.rows import tweet, tweets_df
from tests.test_plans import plan_text


@pytest.mark.parametrize("query", [graph.run_dump_etl, graph.build_pair_features, graph.encode_pair_features], ids=lambda q: q.__name__)
def test_pair_tables_are_stored_in_small_row_groups(spark, scratch, query):
    # Made-up replies to one user.
    raw = tweets_df(spark, [tweet(k, user=str(k + 10), reply_to="1") for k in range(600)])
    raw.write.parquet(f"{scratch}/raw_tweets.parquet")
    line = F.to_json(F.struct(*raw.columns)).alias("line")
    lines = raw.select(F.lit("dump.json").alias("source_file"), F.col("id").alias("line_no"), line)
    lines.write.parquet(f"{scratch}/tweet_lines.parquet")
    spark.createDataFrame([("news",)], "tag string").write.parquet(f"{scratch}/popular_tags.parquet")
    stored = query(spark, scratch)
    assert stored.count() == 600
    files = [f.removeprefix("file://") for f in stored.inputFiles()]
    assert duckdb.execute("SELECT max(row_group_num_rows) FROM parquet_metadata(?)", [files]).fetchone()[0] <= 256


def test_a_bag_repeated_in_many_pairs_is_stored_in_little_space(spark, scratch):
    # Made-up tags.
    tags = F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda k: F.substring(F.md5(k.cast("string")), 1, 6))

    def stored(pairs):
        stages.write_large_rows(spark.range(0, pairs, 1, 1).select("id", tags.alias("hash")), f"{scratch}/{pairs}")
        return duckdb.execute("SELECT sum(total_compressed_size) FROM parquet_metadata(?)", [f"{scratch}/{pairs}/*.parquet"]).fetchone()[0]

    assert stored(40) < 2 * stored(1)


def test_each_end_keeps_its_own_bag_whichever_is_larger(spark):
    large, small = [f"t{k}" for k in range(5000)], ["a", "b"]
    bags = spark.createDataFrame([("5", large), ("3", small), ("7", small[:1])], "user_id_str string, hash array<string>")
    pairs = spark.createDataFrame([("3", "5"), ("5", "7"), ("5", "5"), ("5", "9"), ("1", "3"), ("1", "9")], "uid string, cid string")
    found = {(r.uid, r.cid): (r.uid_hash, r.cid_hash) for r in interactions.attach_hashtag_bags(pairs, bags).collect()}
    assert found == {
        ("3", "5"): (small, large),
        ("5", "7"): (large, small[:1]),
        ("5", "5"): (large, large),
        ("5", "9"): (large, None),
        ("1", "3"): (None, small),
        ("1", "9"): (None, None),
    }


def test_bags_are_copied_no_more_often_when_they_grow(spark):
    def copied(tags):
        bags = spark.range(1).select(F.lit("5").alias("user_id_str"), F.array_repeat(F.lit("tea"), tags).alias("hash"))
        return interactions.bag_copies(bags).agg(F.sum(F.size("hash"))).first()[0]

    assert copied(200_000) <= 10 * copied(20_000)


def test_contacts_are_exported_without_storing_bags_for_each_pair(spark, scratch):
    raw = tweets_df(spark, [tweet(k, user=str(k % 3), reply_to=str((k + 1) % 3)) for k in range(12)])
    popular = spark.createDataFrame([("news",)], "tag string")
    cells = graph.graph_stages(spark, raw, popular, f"{scratch}/cells", "contact_cells")["contact_cells"]
    assert not stages.path_exists(spark, f"{scratch}/cells/pair_features")
    whole = graph.graph_stages(spark, raw, popular, f"{scratch}/all")
    assert stages.is_complete(spark, f"{scratch}/all/pair_features")
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, whole["contact_cells"].collect()))


def test_topic_words_are_counted_before_they_are_shuffled(spark):
    day = dt.date(2026, 3, 2)
    tweets = spark.createDataFrame([(1, day, "tea and cake", 1.0)], "id long, day date, text string, impact double")
    words = spark.createDataFrame([("and",)], "word string")
    plan = plan_text(topics.topics_by_day(tweets, F.broadcast(words), F.broadcast(words)), "simple")
    assert "hashpartitioning(day#" in plan and not [x for x in plan.split("Exchange hashpartitioning(")[1:] if "id#" in x.split(")")[0] and "term#" in x.split(")")[0]]


def test_moves_between_communities_send_no_table_to_the_driver(spark):
    ties = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "one string, two string, weight long")
    members = spark.createDataFrame([("a", "a", 1), ("b", "b", 1)], "member string, community string, degree long")
    assert "Broadcast" not in plan_text(communities._moved(ties, members, 2, 1), "simple")
