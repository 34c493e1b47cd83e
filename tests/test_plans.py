"""Plan shape: built-in expressions only, no cross products, pruned scans, few shuffles."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from chirpflow.operators import interactions
from chirpflow.plans import audit, graph, ingest, lexicons, loader, text
from chirpflow.sources.tweets import raw_tweets
from tests.conftest import data_folder

IN_PLAN_QUERIES = [
    graph.clean_tweets,
    graph.filter_tagged_tweets,
    graph.dedup_tweets,
    graph.flatten_tweets,
    graph.normalize_times,
    graph.user_sightings,
    graph.merge_interactions,
    graph.top_interacting_pairs,
    graph.pair_text_history,
    graph.latest_pair_tweet,
    graph.hashtag_score,
    graph.pair_feature_table,
    graph.symmetrize_pairs,
    graph.contact_index,
    graph.contact_index_string,
    graph.contact_arrays,
    graph.user_contact_degree,
    graph.daily_hashtag_counts,
    text.text_features,
    text.term_frequencies,
    text.impact_score,
    text.censor_tokens,
    text.topic_tfidf,
    text.remove_stop_words,
    audit.reconcile_scores,
    audit.sample_claims,
    audit.column_head,
    loader.read_cell_lines,
    ingest.ingest_tweet_json,
    lexicons.decode_banned_words,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan_text(df, "simple")


@pytest.mark.parametrize("query", IN_PLAN_QUERIES, ids=lambda q: q.__name__)
def test_no_python_udfs_or_cross_products(spark, query):
    plan = plan_text(query(spark, data_folder("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan


def test_pair_summary_shuffles_once(spark):
    clean = graph.clean_tweets(spark, data_folder("sf0.001"))
    summary = interactions.pair_summary(interactions.canonical_pairs(clean, "reply"))
    physical = plan_text(summary).split("== Physical Plan ==")[1].split("\n\n")[0]
    # One exchange deduplicates tweets by id, one groups the events by pair;
    # count, latest event and both histories need no join.
    assert len(re.findall(r"Exchange", physical)) == 2
    assert "Join" not in physical


def test_scan_reads_only_needed_columns(spark):
    df = text.strip_urls_narrow(spark, data_folder("sf0.001"))
    plan = plan_text(df)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert schema == "struct<id:bigint,text:string>"


def test_filters_reach_the_scan(spark):
    plan = plan_text(graph.filter_tagged_tweets(spark, data_folder("sf0.001")))
    assert "PushedFilters: [In(lang" in plan


def test_text_job_shuffles_only_to_deduplicate(spark):
    folder = data_folder("sf0.001")
    df = text.text_features(spark, folder)
    plan = executed_plan(df)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan)
    # The tweets shuffle once, by id; the other exchanges only make the small
    # word lists distinct before they are broadcast.
    tweet_shuffles = [s for s in shuffles if not s.startswith("word#")]
    assert tweet_shuffles and all(s.startswith("id#") for s in tweet_shuffles), shuffles
    assert plan.count("BroadcastHashJoin") == 3


def test_words_travel_without_their_texts(spark):
    plan = plan_text(text.text_features(spark, data_folder("sf0.001")), "simple")
    beside = re.findall(r"\), \[([^\]]*)\], false, \[_row#", plan)
    assert len(beside) == 3 and all(re.fullmatch(r"id#\d+L", columns) for columns in beside), beside


def test_raw_scan_is_declared_schema(spark):
    df = raw_tweets(spark, data_folder("sf0.001"))
    assert "retweeted_status" in df.columns and df.schema["user"].dataType.names[0] == "id"


@pytest.mark.parametrize(
    "query", [graph.user_contact_degree, graph.daily_hashtag_counts], ids=lambda q: q.__name__
)
def test_activity_summaries_combine_before_each_shuffle(spark, query):
    physical = plan_text(query(spark, data_folder("sf0.001"))).split("== Physical Plan ==")[1]
    physical = physical.split("\n\n")[0]
    # One exchange deduplicates tweets by id; each of the two groupings is
    # partially aggregated before its exchange, and nothing is joined.
    assert len(re.findall(r"Exchange", physical)) == 3
    assert len(re.findall(r"HashAggregate", physical)) == 4
    assert "Join" not in physical
