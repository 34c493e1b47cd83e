"""Exact cases and laws for the graph jobs: pairs, summaries, scores, profiles, export."""

from __future__ import annotations

import json
import math

import pytest

from chirpflow.operators import interactions, scores, tweets
from chirpflow.plans import graph
from chirpflow.sources import stages
from chirpflow.sources.lexicons import load_lexicon
from tests.rows import tweet, tweets_df

T1 = "Mon Mar 02 00:00:01 +0000 2026"
T2 = "Mon Mar 02 00:00:02 +0000 2026"
T3 = "Mon Mar 02 00:00:03 +0000 2026"


@pytest.fixture()
def popular(spark):
    return load_lexicon(spark.createDataFrame([("Tag0",), ("tag20",)], "tag string"), "tag", "tag")


def clean(spark, rows):
    return graph.build_tweets_table(tweets_df(spark, rows))


def test_filter_requires_hashtag_listed_language_and_fields(spark):
    raw = tweets_df(
        spark,
        [
            tweet(1),
            tweet(2, tags=[]),
            tweet(3, tags=None),
            tweet(4, lang="de"),
            tweet(5, lang="EN"),
            tweet(6, text=""),
            tweet(7, user=None),
            tweet(8, created_at=None),
            tweet(9, lang="in"),
        ],
    )
    kept = sorted(r.id for r in tweets.filter_tagged_tweets(raw).collect())
    assert kept == [1, 6, 9]


def test_dedup_keeps_one_whole_row(spark):
    raw = tweets_df(spark, [tweet(1, fav=3), tweet(1, fav=2), tweet(1, fav=2), tweet(2)])
    out = sorted(tweets.dedup_tweets(raw).collect(), key=lambda r: r.id)
    assert [(r.id, r.favorite_count) for r in out] == [(1, 2), (2, 1)]


def test_clean_table_keeps_tag_case_and_repeats_and_parses_time(spark):
    rows = [tweet(1, tags=["A", "a", "A"], created_at="Mon Mar 2 00:00:01 +0000 2026")]
    row = clean(spark, rows).first()
    assert row.hashtags == ["A", "a", "A"] and row.created_at is None


def test_canonical_pairs_order_ids_as_strings(spark):
    rows = [tweet(1, user="9", reply_to="10"), tweet(2, user="5", reply_to="5")]
    events = {r.tweet_id: r for r in interactions.canonical_pairs(clean(spark, rows), "reply").collect()}
    assert (events[1].uid, events[1].cid) == ("10", "9")
    assert (events[2].uid, events[2].cid) == ("5", "5")


def test_tweet_both_reply_and_retweet_counts_twice(spark):
    rows = [tweet(1, user="1", reply_to="2", retweet_of=("77", "2"))]
    c = clean(spark, rows)
    assert interactions.canonical_pairs(c, "reply").count() == 1
    assert interactions.canonical_pairs(c, "retweet").count() == 1


def test_pair_summary_latest_and_histories(spark):
    rows = [
        tweet(30, user="1", reply_to="2", text="late", created_at=T3, tags=["z"]),
        tweet(10, user="2", reply_to="1", text="early", created_at=T1, tags=["a", "b"]),
        tweet(20, user="1", reply_to="2", text="tie-small", created_at=T2, tags=["c"]),
        tweet(21, user="1", reply_to="2", text="tie-large", created_at=T2, tags=["d"]),
        tweet(5, user="1", reply_to="2", text="no-time", created_at="bad", tags=["e"]),
    ]
    s = interactions.pair_summary(interactions.canonical_pairs(clean(spark, rows), "reply")).first()
    assert (s.uid, s.cid, s["count"]) == ("1", "2", 5)
    assert (s.tweet, s.tweet_id) == ("late", 30)
    assert s.tw_list == "no-time:::early:::tie-small:::tie-large:::late"
    assert s.ht_list == "e:::a,b:::c:::d:::z"


def test_latest_ties_go_to_larger_numeric_id_string(spark):
    rows = [
        tweet(1, user="1", reply_to="2", text="a", created_at=T2, id_str="9"),
        tweet(2, user="1", reply_to="2", text="b", created_at=T2, id_str="10"),
    ]
    s = graph.summary_table(clean(spark, rows), "reply").first()
    assert s.tweet == "b"


def _pairs(spark, rows):
    c = clean(spark, rows)
    merged = interactions.merge_interactions(graph.summary_table(c, "reply"), graph.summary_table(c, "retweet"))
    return c, merged


def test_merge_and_interaction_score(spark):
    rows = [tweet(i, user="1", reply_to="2") for i in range(1, 7)]
    rows += [tweet(100 + i, user="2", retweet_of=(f"9{i}", "1")) for i in range(2)]
    rows += [tweet(200 + i, user="1", retweet_of=(f"8{i}", "3")) for i in range(3)]
    _, merged = _pairs(spark, rows)
    got = {(r.uid, r.cid): r for r in scores.interaction_score(merged).collect()}
    assert got[("1", "2")].intscore == pytest.approx(math.log(15))
    assert (got[("1", "3")].rp_count, got[("1", "3")].rt_count) == (0, 3)
    assert got[("1", "3")].intscore == pytest.approx(math.log(4))


def test_latest_contact_by_id_and_by_time(spark):
    rows = [
        tweet(5, user="1", reply_to="2", text="reply", created_at=T3),
        tweet(9, user="2", retweet_of=("77", "1"), text="retweet", created_at=T1),
    ]
    _, merged = _pairs(spark, rows)
    by_id = scores.latest_contact(merged, "id").first()
    by_time = scores.latest_contact(merged, "time").first()
    assert (by_id.abs_latest, by_id.picked) == ("retweet", "retweet")
    assert (by_time.abs_latest, by_time.picked) == ("reply", "reply")


def test_latest_contact_one_side(spark):
    _, merged = _pairs(spark, [tweet(5, user="1", reply_to="2", text="only")])
    row = scores.latest_contact(scores.interaction_score(merged), "id").first()
    assert (row.abs_latest, row.picked) == ("only", "reply")


def _hscore(spark, rows, popular):
    c, merged = _pairs(spark, rows)
    return {(r.uid, r.cid): r for r in scores.hashtag_score(merged, c, popular).collect()}


def _many(start, user, tag, n, **kw):
    return [tweet(start + i, user=user, tags=[tag], **kw) for i in range(n)]


def test_hashtag_score_threshold(spark, popular):
    ten = _many(10, "1", "spark", 4) + _many(20, "2", "Spark", 5) + [tweet(1, user="1", reply_to="2", tags=["spark"])]
    got = _hscore(spark, ten, popular)[("1", "2")]
    assert (got.m, got.hscore) == (10, 1.0)
    eleven = _many(10, "1", "spark", 9) + _many(20, "2", "Spark", 1) + [tweet(1, user="1", reply_to="2", tags=["spark"])]
    got = _hscore(spark, eleven, popular)[("1", "2")]
    assert got.m == 11 and got.hscore == pytest.approx(1 + math.log(2))


def test_hashtag_score_self_pair_counts_twice(spark, popular):
    rows = [tweet(1, user="7", reply_to="7", tags=["x", "y"])] + _many(10, "7", "x", 4)
    got = _hscore(spark, rows, popular)[("7", "7")]
    assert got.m == 12 and got.hscore == pytest.approx(1 + math.log(3))


def test_hashtag_score_popular_and_missing_bag(spark, popular):
    rows = [tweet(1, user="1", reply_to="2", tags=["TAG0"])] + _many(10, "2", "tag0", 20)
    rows += [tweet(50, user="1", reply_to="99", tags=["x"])]
    got = _hscore(spark, rows, popular)
    assert (got[("1", "2")].m, got[("1", "2")].hscore) == (0, 1.0)
    assert got[("1", "99")].m is None and got[("1", "99")].hscore == 1.0


def test_hashtag_score_is_symmetric(spark, popular):
    rows = [tweet(1, user="1", reply_to="2", tags=["a"])] + _many(10, "1", "b", 8) + _many(30, "2", "B", 6)
    rows += _many(50, "2", "a", 3)
    c = clean(spark, rows)
    pairs = spark.createDataFrame([("1", "2"), ("2", "1")], "uid string, cid string")
    got = {(r.uid, r.cid): r.m for r in scores.hashtag_overlap(pairs, c, popular).collect()}
    assert got[("1", "2")] == got[("2", "1")] == 1 + 3 + 8 + 6


def test_latest_profile_from_later_retweet(spark):
    rows = [
        tweet(1, user="5", screen_name="old", created_at=T1),
        tweet(2, user="6", retweet_of=("3", "5"), created_at=T3),
    ]
    users = {r.user_id_str: r for r in graph.build_users_table(tweets_df(spark, rows)).collect()}
    assert (users["5"].screen_name, users["5"].tweet_id_str) == ("name5", "3")
    assert users["5"].ts is not None


def test_graph_stages_resume_after_stop(spark, scratch, popular):
    rows = [tweet(i, user=str(i % 3), reply_to=str((i + 1) % 3), tags=[f"t{i % 2}"]) for i in range(12)]
    raw = tweets_df(spark, rows)
    once = graph.graph_stages(spark, raw, popular, f"{scratch}/a")["contact_cells"]
    partial = f"{scratch}/b"
    graph.graph_stages(spark, raw, popular, partial, until="reply_summary")
    # A staging folder left by a stopped write is ignored on restart.
    stages.write_stage(spark.range(1), f"{partial}/retweet_summary.staging-left-over")
    done = graph.graph_stages(spark, raw, popular, partial)
    resumed = done["contact_cells"]
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, once.collect()))
    again = graph.graph_stages(spark, raw, popular, partial)
    assert again["contact_cells"].count() == resumed.count()
    assert stages.is_complete(spark, f"{partial}/users")


def test_user_contact_degree_counts_pairs_and_events(spark):
    rows = [
        tweet(1, user="1", reply_to="2"),
        tweet(2, user="2", reply_to="1"),
        tweet(3, user="1", retweet_of=("77", "3")),
        tweet(4, user="5", reply_to="5"),
        tweet(5, user="1", reply_to="2", retweet_of=("78", "2")),
        tweet(6, user="9"),
    ]
    out = {r.uid: (r.contacts, r.reply_events, r.retweet_events)
           for r in interactions.user_contact_degree(clean(spark, rows)).collect()}
    assert out == {"1": (2, 3, 2), "2": (1, 3, 1), "3": (1, 0, 1), "5": (1, 1, 0)}


def test_daily_hashtag_counts_fold_case_and_count_each_tweet_once(spark):
    import datetime as dt

    rows = [
        tweet(1, user="1", tags=["A", "a", "b"], created_at=T1),
        tweet(2, user="1", tags=["a"], created_at=T2),
        tweet(3, user="2", tags=["A"], created_at="Tue Mar 03 23:59:59 +0000 2026"),
        tweet(4, user="3", tags=["a"], created_at="Mon Mar 2 00:00:01 +0000 2026"),
        tweet(5, user="4", tags=["c"], created_at="Tue Mar 03 02:00:00 +0500 2026"),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {(r.day, r.tag): (r.tweets, r.users)
               for r in tweets.daily_hashtag_counts(clean(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert got == {
        (d2, "a"): (2, 1),
        (d2, "b"): (1, 1),
        (d2, "c"): (1, 1),
        (d3, "a"): (1, 1),
        (None, "a"): (1, 1),
    }


def hot_user_rows():
    """Made-up tweets: user "999" writes a third of them and replies to most users.

    "501" and "502" are only ever replied to, so they have no bag; about one
    tweet in twenty replies to its own author; one tweet in four also retweets.
    Raw row fields used by the checks: 0 is the id, 2 the time, 5 the user,
    6 the entities, 8 the reply target, 9 the retweeted status.
    """
    import random

    rng = random.Random(7)
    pool = ["a", "A", "b", "c", "d", "Tag0", "tag0", "e", "x,y"]
    times = [T1, T2, "Tue Mar 03 10:00:00 +0000 2026", "Mon Mar 2 00:00:01 +0000 2026"]
    hot = "999"
    users = [str(i) for i in range(1, 41)] + ["501", "502"]
    authors = [hot] * 100 + [rng.choice(users[:40]) for _ in range(200)]
    rows = []
    for i, author in enumerate(authors):
        target = rng.choice(users + [hot]) if author != hot else rng.choice(users)
        if rng.random() < 0.05:
            target = author
        origin = (str(9000 + i), rng.choice(users + [hot])) if rng.random() < 0.25 else None
        tags = [rng.choice(pool) for _ in range(rng.randint(1, 4))]
        rows.append(
            tweet(i + 1, user=author, reply_to=target, retweet_of=origin, tags=tags,
                  created_at=rng.choice(times))
        )
    return rows


def test_hashtag_overlap_with_a_hot_user_matches_brute_force(spark, popular):
    from collections import Counter

    rows = hot_user_rows()
    c = clean(spark, rows)
    pairs = interactions.canonical_pairs(c, "reply").select("uid", "cid").distinct()
    got = {(r.uid, r.cid): r.m for r in scores.hashtag_overlap(pairs, c, popular).collect()}

    counts: dict[str, Counter] = {}
    for r in rows:
        bag = counts.setdefault(r[5][1], Counter())
        bag.update(t[0].lower() for t in r[6][0] if t[0].lower() not in {"tag0", "tag20"})
    want = {}
    for r in rows:
        u, v = sorted([r[5][1], r[8]])
        if u not in counts or v not in counts:
            want[(u, v)] = None
        else:
            shared = set(counts[u]) & set(counts[v])
            want[(u, v)] = sum(counts[u][t] + counts[v][t] for t in shared)
    assert got == want
    assert len(got) > 100 and any(m is None for m in got.values())



def test_activity_summaries_with_a_hot_user_match_brute_force(spark):
    import datetime as dt
    import re
    from collections import Counter

    rows = hot_user_rows()
    c = clean(spark, rows)

    pairs: dict[tuple, Counter] = {}
    for r in rows:
        me = r[5][1]
        for kind, other in (("rp", r[8]), ("rt", r[9][1][0] if r[9] else None)):
            if other is not None:
                pairs.setdefault(tuple(sorted([me, other])), Counter())[kind] += 1
    degree: dict[str, list] = {}
    for (u, v), n in pairs.items():
        for end in {u, v}:
            d = degree.setdefault(end, [0, 0, 0])
            d[0] += 1
            d[1] += n["rp"]
            d[2] += n["rt"]
    got = {r.uid: [r.contacts, r.reply_events, r.retweet_events]
           for r in interactions.user_contact_degree(c).collect()}
    assert got == degree and got["999"][0] > 30

    daily: dict[tuple, list] = {}
    for r in rows:
        text = r[2][4:]
        exact = re.fullmatch(r"[A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}", text)
        day = dt.datetime.strptime(text, "%b %d %H:%M:%S %z %Y").date() if exact else None
        for tag in {t[0].lower() for t in r[6][0]}:
            entry = daily.setdefault((day, tag), [0, set()])
            entry[0] += 1
            entry[1].add(r[5][1])
    want = {k: (n, len(authors)) for k, (n, authors) in daily.items()}
    got_daily = {(r.day, r.tag): (r.tweets, r.users)
                 for r in tweets.daily_hashtag_counts(c).collect()}
    assert got_daily == want


def test_pairs_and_tags_come_from_the_same_capture(spark, scratch):
    # Two made-up captures of one tweet that differ in text, reply target and tags.
    rows = [tweet(1, "5", "x", ["one"], reply_to="7"), tweet(1, "5", "y", ["two"], reply_to="6")]
    tweets_df(spark, rows).write.parquet(f"{scratch}/raw_tweets.parquet")
    (row,) = graph.attach_hashtag_bags(spark, scratch).collect()
    assert (row["uid"], row["cid"], row["uid_hash"]) in [("5", "7", ["one"]), ("5", "6", ["two"])]
