"""Trends on a stream, forecasts and communities, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations
from statistics import mean, median
from math import log1p

from chirpflow.operators import communities, forecasts
from chirpflow.operators.hashtags import tag_activity, trending_hashtags
from chirpflow.plans import topics
from chirpflow.sources.stages import checkpointed
from chirpflow.sources.tweets import raw_tweets
from chirpflow.streaming import tweets as streams
from tests.conftest import data_folder
from tests.rows import tweet, tweets_df

CUTOFF = datetime(2026, 3, 23, tzinfo=timezone.utc)


def at(day: int, hour: int = 0) -> str:
    return f"Mon Mar {day:02d} {hour:02d}:30:00 +0000 2026"


def test_trends_are_the_same_after_a_restart_with_late_and_repeated_tweets(spark, scratch):
    early = [tweet(k, user=str(k), tags=("Spring", "spring"), created_at=at(3, k)) for k in range(1, 5)]
    late = [tweet(9, user="9", tags=("rain",), created_at=at(2)), tweet(1, user="1", tags=("spring",), created_at=at(3, 1), fav=7)]
    folder, out = f"{scratch}/in", f"{scratch}/out"
    tweets_df(spark, early).write.parquet(f"{folder}/a")
    streams.run_trending_hashtags(spark, f"{folder}/*", out)
    tweets_df(spark, late).write.parquet(f"{folder}/b")
    resumed = streams.run_trending_hashtags(spark, f"{folder}/*", out).collect()
    assert len(streams.stages.list_children(spark, f"{out}/tag_activity")) == 2
    assert sorted(resumed) == sorted(trending_hashtags(tag_activity(tweets_df(spark, early + late))).collect())
    third = {r["tag"]: r for r in resumed if r["window_start"] == datetime(2026, 3, 3)}
    assert third.keys() == {"spring"} and third["spring"]["authors"] == third["spring"]["rise"] == 4


def test_forecasts_learn_from_the_past_only(spark):
    rows = [tweet(k, user="7", created_at=at(3), rt=40 + k % 3) for k in range(25)]
    rows += [tweet(100 + k, user=str(50 + k), created_at=at(4), rt=2, followers=1000) for k in range(5)]
    new = lambda rt: [
        tweet(200, user="7", created_at=at(24), rt=rt),
        tweet(201, user="8", created_at=at(25), rt=rt, followers=900),
        tweet(202, user="9", created_at=at(25), rt=None, followers=None),
        tweet(203, user="9", created_at=at(25), rt=-1, followers=10**9),
    ]
    forecast = lambda raw: {r[0]: r[1:] for r in forecasts.forecast_retweets(forecasts.observed_tweets(tweets_df(spark, raw)), CUTOFF).collect()}
    found = forecast(rows + new(5))
    everybody = float(median([r[-1] for r in rows]))
    assert found == {200: (41.0, 5), 201: (2.0, 5), 202: (everybody, None), 203: (everybody, None)}
    assert {k: v[0] for k, v in forecast(rows + new(5000)).items()} == {k: v[0] for k, v in found.items()}
    assert {v[0] for v in forecast(new(5)).values()} == {0.0}


def test_forecasts_beat_the_median(spark):
    folder = data_folder("sf0.1")
    seen = forecasts.observed_tweets(raw_tweets(spark, folder))
    usual = seen.where(f"epoch < {int(CUTOFF.timestamp())}").selectExpr("median(actual)").first()[0]
    rows = topics.forecast_retweets(spark, folder).where("actual is not null").collect()
    error = mean(abs(log1p(r["predicted"]) - log1p(r["actual"])) for r in rows)
    assert len(rows) > 1000 and error < 0.95 * mean(abs(log1p(usual) - log1p(r["actual"])) for r in rows)


def test_planted_communities_are_found_around_somebody_whom_everybody_knows(spark):
    groups = [[f"{name}{k}" for k in range(7)] for name in "abcd"]
    links = [pair for group in groups for pair in combinations(group, 2)]
    links += [(user, "star") for group in groups for user in group] + [("a0", "b0"), ("c1", "d1"), ("a1", "a1")]
    reacted = spark.createDataFrame([("reply", k, a, b) for k, (a, b) in enumerate(links)], "kind string, id long, author string, target string")
    found = communities.user_communities(reacted, checkpointed).collect()
    place = {r["user_id_str"]: r["community"] for r in found}
    assert [{place[user] for user in group} for group in groups] == [{group[0]} for group in groups]
    assert len(found) == 29 and sum(1 for r in found if r["members"] == 7) == 21
    assert sorted(communities.user_communities(reacted.repartition(5), checkpointed).collect()) == sorted(found)
    assert communities.user_communities(reacted.limit(0), checkpointed).count() == 0
