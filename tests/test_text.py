"""Exact cases for the text rules: URLs, words, stop words, counts, impact, censoring."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.text import rot13, strip_urls
from chirpflow.operators import text as textops
from chirpflow.plans.text import text_base, text_feature_table
from chirpflow.sources.lexicons import load_encoded_lexicon, load_lexicon
from tests.rows import tweet, tweets_df

STOP = ["i", "the", "of", "and", "to", "a", "in", "is", "that", "it"]
# Banned words stored in ROT13: qnea = darn, urpx = heck.
BANNED = ["qnea", "urpx"]


@pytest.fixture()
def stop(spark):
    return load_lexicon(spark.createDataFrame([(w,) for w in STOP], "word string"), "word")


@pytest.fixture()
def banned(spark):
    return load_encoded_lexicon(spark.createDataFrame([(w,) for w in BANNED], "word string"), "word")


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id long, text string")


def one_column(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_rot13_keeps_digits_and_case(spark):
    df = spark.createDataFrame([("42Qnea",), ("URPX",)], "w string")
    assert [r[0] for r in df.select(rot13(F.col("w"))).collect()] == ["42Darn", "HECK"]


def test_encoded_lexicon_decodes_and_lowercases(spark):
    lines = spark.createDataFrame([("qnea\r",), ("URPX",), ("42Qnea",), ("",), ("\r",)], "word string")
    got = sorted(r.word for r in load_encoded_lexicon(lines, "word").collect())
    assert got == ["", "42darn", "darn", "heck"]


def test_lexicon_keeps_leading_space_and_merges_case(spark):
    lines = spark.createDataFrame([("The",), ("the\r",), (" in",), ("",)], "word string")
    assert sorted(r.word for r in load_lexicon(lines, "word").collect()) == ["", " in", "the"]


@pytest.mark.parametrize(
    "text, narrow, full",
    [
        ("see https://t.co/Ab1", "see https://t.co/Ab1", "see "),
        ("see http://example.org/x", "see rg/x", "see "),
        ("a ftp://files.ru/y b", "a ru/y b", "a  b"),
        ("xhttp://ab\tc", "x", "x\tc"),
        (None, None, None),
    ],
)
def test_url_rules(spark, text, narrow, full):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(strip_urls(F.col("text"), "narrow"), strip_urls(F.col("text"), "full")).first()
    assert (row[0], row[1]) == (narrow, full)


def test_tokenize_word_rule(spark):
    df = texts(spark, ["Query 3 is su-per-b! I'mmmm lovin' it!", "café 42 x-1", None, "!!"])
    got = textops.tokenize(df).orderBy("id", "pos").collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, []).append((r.pos, r.term))
    assert by_id[0] == list(enumerate(["Query", "is", "su-per-b", "I'mmmm", "lovin'", "it"]))
    assert by_id[1] == [(0, "caf"), (1, "x-1")]
    assert 2 not in by_id and 3 not in by_id


def test_remove_stop_words_any_case(spark, stop):
    df = texts(spark, ["The THE the tea It"])
    kept = textops.remove_stop_words(textops.tokenize(df), stop).orderBy("pos").collect()
    assert [(r.pos, r.term) for r in kept] == [(3, "tea")]


def test_term_frequencies(spark, stop):
    df = texts(spark, ["Tea is tea tea", "I is", None])
    plain = one_column(textops.term_frequencies(df, stop), "freqmap")
    folded = one_column(textops.term_frequencies(df, stop, fold_case=True), "freqmap")
    assert [None if v is None else json.loads(v) for v in plain] == [{"Tea": 1, "tea": 2}, {}, None]
    assert plain[0] == '{"Tea":1,"tea":2}'
    assert [None if v is None else json.loads(v) for v in folded] == [{"tea": 3}, {}, None]


@pytest.mark.parametrize(
    "text, fav, fl, rt, words, impact",
    [
        ("I like green tea", 1, 1, 1, 3, 9.0),
        ("I", 7, 5, 11, 0, 0.0),
        ("green tea", 0, 2000000000, 0, 2, 4000000000.0),
        ("green tea", None, 1, 1, 2, None),
        ("green https://x.org/tea-tea", 1, 0, 0, 3, 3.0),
        (None, 1, 1, 1, None, None),
    ],
)
def test_impact_score(spark, stop, text, fav, fl, rt, words, impact):
    df = spark.createDataFrame(
        [(0, text, fav, fl, rt)],
        "id long, text string, favorite_count long, followers_count long, retweet_count long",
    )
    row = textops.impact_score(df, stop).first()
    assert (row.words, row.impact) == (words, impact)


@pytest.mark.parametrize(
    "text, substring, token",
    [
        ("what the heck, darn socks", "what the h**k, d**n socks", "what the h**k, d**n socks"),
        ("he.ck da rn", "he.ck da rn", "he.ck da rn"),
        ("heck HECK checked", "h**k H**K ch**ked", "h**k H**K checked"),
        ("Darn darned", "D**n darned", "D**n darned"),
        ("checked", "checked", "checked"),
        ("it's heck-darn", "it's h**k-d**n", "it's h**k-d**n"),
        ("", "", ""),
        (None, None, None),
    ],
)
def test_censor_modes(spark, banned, text, substring, token):
    df = texts(spark, [text])
    got_sub = textops.censor(df, banned, mode="substring").first().censored
    got_tok = textops.censor(df, banned, mode="token").first().censored
    assert (got_sub, got_tok) == (substring, token)
    if text is not None:
        assert len(got_sub) == len(text) and len(got_tok) == len(text)


def test_text_features_one_row_per_id_and_laws(spark, stop, banned):
    # Made-up captures: id 1 twice with moved counters, id 2 not English.
    raw = tweets_df(
        spark,
        [
            tweet(1, text="heck green tea", fav=1, rt=1, followers=1, tags=None),
            tweet(1, text="heck green tea", fav=5, rt=1, followers=1, tags=None),
            tweet(2, text="green", lang="fr"),
            tweet(3, text="", fav=0, rt=0, followers=0),
        ],
    )
    out = text_feature_table(text_base(raw), stop, banned).orderBy("id").collect()
    assert [r.id for r in out] == [1, 3]
    first = out[0]
    assert first.fav_cnt == 1 and first.censored == "h**k green tea"
    assert first.imapctscore == 3 * (first.fav_cnt + first.fl_cnt + first.rt_cnt)
    assert json.loads(first.freqmap) == {"heck": 1, "green": 1, "tea": 1}
    assert first.epochtime == 1772409607
    assert out[1].freqmap == "{}" and out[1].censored == "" and out[1].imapctscore == 0.0


def test_topic_tfidf(spark, stop):
    rows = spark.createDataFrame(
        [(1, "tea tea cake", 100, 5), (2, "tea", 150, 5), (3, "", 120, 5), (4, "tea", 999, 5), (5, "x", 120, None)],
        "id long, text string, epoch long, user_id long",
    )
    got = {r.term: r for r in textops.topic_tfidf(rows, stop, 100, 200, 0, 10).collect()}
    assert set(got) == {"tea", "cake"}
    assert (got["tea"].tf_sum, got["tea"].df) == (3, 2)
    assert got["tea"].score == pytest.approx(3 * math.log(3 / 2))
    assert got["cake"].score == pytest.approx(math.log(3))
