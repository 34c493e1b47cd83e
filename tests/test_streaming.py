"""Streaming jobs reach the batch results across batches and restarts."""

from __future__ import annotations

import pytest

from chirpflow.plans import graph
from chirpflow.plans.text import text_base, text_feature_table
from chirpflow.sources.lexicons import load_encoded_lexicon, load_lexicon
from chirpflow.streaming import tweets as streams
from tests.rows import tweet, tweets_df

T1 = "Mon Mar 02 00:00:01 +0000 2026"
T2 = "Tue Mar 03 00:00:02 +0000 2026"
T0 = "Mon Feb 23 00:00:02 +0000 2026"

# Made-up captures spread over three arrival files; ids 2 and 5 repeat across files.
BATCHES = [
    [tweet(1, user="1", reply_to="2", text="hello heck"), tweet(2, user="2", created_at=T1, fav=1)],
    [tweet(2, user="2", created_at=T1, fav=9), tweet(3, user="3", retweet_of=("9", "1"), created_at=T2)],
    [tweet(4, user="1", created_at=T0), tweet(5, user="4", lang="ja"), tweet(5, user="4", lang="ja")],
]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        tweets_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _source(folder):
    return f"{folder}/part*"


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def all_raw(spark):
    return tweets_df(spark, [r for b in BATCHES for r in b])


def test_stream_clean_tweets_with_restart(spark, scratch, all_raw):
    src = f"{scratch}/src"
    _write_batches(spark, src, BATCHES[:2])
    out = f"{scratch}/out"
    streams.run_clean_tweets(spark, _source(src), out, max_files_per_trigger=1)
    _write_batches(spark, src, BATCHES)
    result = streams.run_clean_tweets(spark, _source(src), out, max_files_per_trigger=1)
    assert result.count() == result.select("id").distinct().count() == 5
    assert _rows(result.select(*graph.build_tweets_table(all_raw).columns)) == _rows(
        graph.build_tweets_table(all_raw)
    )


def test_stream_text_features_match_batch(spark, scratch, all_raw):
    stop = load_lexicon(spark.createDataFrame([("the",)], "word string"), "word")
    banned = load_encoded_lexicon(spark.createDataFrame([("urpx",)], "word string"), "word")
    src = f"{scratch}/src"
    _write_batches(spark, src, BATCHES[:1])
    out = f"{scratch}/out"
    streams.run_text_features(spark, _source(src), stop, banned, out, max_files_per_trigger=1)
    _write_batches(spark, src, BATCHES)
    got = streams.run_text_features(spark, _source(src), stop, banned, out, max_files_per_trigger=1)
    want = text_feature_table(text_base(all_raw), stop, banned)
    assert got.count() == got.select("id").distinct().count() == want.count()
    # Repeats of id 2 arrive in different batches: the first to arrive survives.
    key = ["id", "tweet", "censored", "freqmap"]
    assert _rows(got.select(*key)) == _rows(want.select(*key))


def test_stream_latest_profiles_match_batch(spark, scratch, all_raw):
    src = f"{scratch}/src"
    _write_batches(spark, src, BATCHES)
    users = streams.run_latest_profiles(spark, _source(src), f"{scratch}/out", max_files_per_trigger=1)
    assert _rows(users) == _rows(graph.build_users_table(all_raw))
