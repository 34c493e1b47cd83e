"""Inputs that must arrive whole: JSON lines, CSV values, claimed scores, and the dump job."""

from __future__ import annotations

import json
import math
import re

import pytest

from chirpflow.functions.scores import interaction_score
from chirpflow.functions.times import parse_tweet_time
from chirpflow.operators.audit import claim_score
from chirpflow.plans import graph
from chirpflow.sources.csv import read_headerless_csv, write_headerless_csv
from chirpflow.sources.stages import list_children
from chirpflow.sources.tweets import malformed_tweet_lines, parse_tweet_lines
from pyspark.sql import functions as F
from tests.conftest import data_folder
from tests.test_plans import plan_text

LINES = "source_file string, line_no long, line string"


def test_only_lines_that_are_one_object_give_tweets(spark):
    good = ['{"id":1}', ' {"id":2} ', '{"id":9,"id":3}', "{}"]
    bad = ['{"id":1} junk', '{"id":1}{"id":2}', '{"id":1}]', '{"id":1},{"id":2}', '{"id":1},"w":2', "[]", "null", "", '{"id":']
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate(good + bad)], LINES)
    assert [r["id"] for r in parse_tweet_lines(lines).orderBy("line_no").collect()] == [1, 2, 3, None]
    assert {r["line"] for r in malformed_tweet_lines(lines).collect()} == set(bad)


def test_csv_values_survive_a_round_trip(spark, scratch):
    rows = [(" padded ", "two\nlines"), ('a "quoted", value', "\\back"), ("plain", None)]
    write_headerless_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/csv")
    assert {tuple(r) for r in read_headerless_csv(spark, f"{scratch}/csv").collect()} == set(rows)


@pytest.mark.parametrize(
    "claim, score",
    [("12", 12.0), (" -1.5e2 ", -150.0), (".5", 0.5), ("12d", None), ("12.5f", None), ("0x1p3", None), ("NaN", None), ("", None), (None, None)],
)
def test_claims_are_decimal_numbers(spark, claim, score):
    assert spark.createDataFrame([(claim,)], "c string").select(claim_score(F.col("c"))).first()[0] == score


def test_month_names_are_case_sensitive(spark):
    times = [f"Mon {m} 02 00:00:07 +0000 2026" for m in ("Mar", "MAR", "mar")]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(parse_tweet_time(F.col("t")).isNull())
    assert [r[0] for r in rows.collect()] == [False, True, True]


def test_counting_pairs_reads_no_texts(spark):
    plan = plan_text(graph.top_interacting_pairs(spark, data_folder("sf0.001")))
    assert "description" not in "".join(re.findall(r"ReadSchema: [^\n]*", plan))
    assert not re.search(r"Exchange[^\n]*\n[^\n]*(content|description)", plan)


def test_a_stage_runs_only_what_it_needs(spark, scratch):
    folder = data_folder("sf0.001")
    raw, popular = graph._inputs(spark, folder)
    graph.graph_stages(spark, raw, popular, scratch, "hashtag_bags")
    assert list_children(spark, scratch) == ["hashtag_bags", "tweets", "valid_tweets"]


def test_dump_job_stores_its_tables_and_resumes(spark, scratch):
    folder = data_folder("sf0.001")
    whole = graph.run_dump_etl(spark, folder, f"{scratch}/whole")
    stored = set(list_children(spark, f"{scratch}/whole"))
    assert stored == {"quarantine", *graph.STAGE_INPUTS}
    # A run that was stopped after its first two tables.
    lines = spark.read.parquet(f"{folder}/tweet_lines.parquet")
    for name in ("quarantine", "valid_tweets"):
        spark.read.parquet(f"{scratch}/whole/{name}").write.parquet(f"{scratch}/part/{name}")
    again = graph.run_dump_etl(spark, folder, f"{scratch}/part")
    assert whole.count() > 0 and sorted(map(str, whole.collect())) == sorted(map(str, again.collect()))
    ingested = parse_tweet_lines(lines).count()
    assert ingested + spark.read.parquet(f"{scratch}/whole/quarantine").count() == lines.count()
