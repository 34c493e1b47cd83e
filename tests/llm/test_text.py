"""Contamination, secrets, licences, tokens, shards and classifiers on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from chirpflow.llm.contamination import find_contamination, remove_contamination
from chirpflow.llm.language import fit_language, predict_language
from chirpflow.llm.licences import HINT, SENTENCES, find_licences
from chirpflow.llm.secrets import ALPHABET, FORMATS, MarkovModel, find_secrets, fit_markov, labelled_tokens, redact
from chirpflow.llm.sentencepieces import decode_pieces, encode_pieces, read_model
from chirpflow.llm.sharding import assign_shards
from chirpflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import documents, prose

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS)


def test_contamination_equals_a_direct_search(spark, docs):
    texts = dict(documents())
    items = [("a", texts[105]), ("b", prose(2, 40)), ("c", "Two, WORDS"), ("d", None), ("e", "!!"), (None, texts[106])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "hits", "items"]
    for row in found.collect():
        words, hit, names = split(row["text"]), set(), set()
        for name, text in items:
            item = split(text)
            width = min(10, len(item))
            windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)} if item else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    names |= {name} - {None}
        assert row["n_words"] == len(words)
        assert {k for h in row["hits"] for k in range(h["first"], h["last"] + 1)} == hit
        assert row["items"] == sorted(names)


def test_only_the_benchmark_passage_is_cut(spark):
    passage = prose(2, 12)
    rows = [(1, f"Before, {passage}! After."), (2, "Clean text."), (3, None)]
    out = remove_contamination(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame([("a", passage)], "item_id string, text string")
    )
    assert dict(out.collect()) == {1: "Before, ! After.", 2: "Clean text.", 3: None}


def test_a_benchmark_of_any_size_is_searched_whole(spark, docs):
    items = [(f"i{k}", prose(k, 30)) for k in range(30)] + [("two", "two words"), (None, prose(1, 50)), ("long", prose(1, 400))]
    small = spark.createDataFrame(items, "item_id string, text string")
    large = small.union(spark.range(70).select(F.concat(F.lit("p"), "id"), F.repeat(F.lit("! "), 500_000)))
    by_id = lambda rows: sorted(map(tuple, rows.collect()))
    found = by_id(find_contamination(docs, small))
    assert sum(len(r[4]) > 1 for r in found) and by_id(find_contamination(docs, large)) == found
    assert by_id(remove_contamination(docs, large)) == by_id(remove_contamination(docs, small))


def test_secrets_are_located_and_masked(spark, docs):
    # Made-up credentials.
    key, digest, blob = "AKIA" + "Q7" * 8, "0a1b2c3d" * 5, "kX9vQ2mZr8Lp4TnB7wYc3HsJ"
    rows = [
        (1, f"é Password: 'hunter22' and {key}"),
        (2, f'token = "{digest}" tail'),
        (3, "token: key = abcdefg"),
        (4, f"see {blob} here, not averyveryordinarywordindeed"),
        (5, None),
        (6, ""),
    ]
    model = fit_markov(labelled_tokens(docs.where("text is not null")))
    found = find_secrets(spark.createDataFrame(rows, DOCS), model).withColumn("clean", redact(F.col("text"), F.col("secrets")))
    spans = {r["doc_id"]: ([tuple(s) for s in r["secrets"]], r["clean"]) for r in found.collect()}
    assert spans[1] == ([(2, 0, 21), (27, 1, 47)], "é [SECRET]' and [SECRET]")
    assert spans[2] == ([(0, 0, 49), (9, 2, 49)], '[SECRET]" tail')
    assert spans[3] == ([], "token: key = abcdefg")
    assert spans[4] == ([(4, 3, 28)], "see [SECRET] here, not averyveryordinarywordindeed")
    assert spans[5] == ([], None) and spans[6] == ([], "")


def test_ordinary_identifiers_are_no_secrets(spark, docs):
    ordinary = """==================== -------------------------------- AbstractSingletonProxyFactoryBean
        /usr/local/lib/python3/site-packages/numpy covid-19-related-symptoms-2021 /articles/2024/03/how-to-cook-rice
        getDefaultSharedPreferences NEXT_PUBLIC_API_BASE_URL 2021-03-14-daylight-saving-time 2023-01-01/2023-12-31
        how-i-lost-30-pounds-in-90-days node_modules/lodash/fp/placeholder MAXIMUM_RETRY_ATTEMPTS_EXCEEDED""".split()
    # Made-up keys.
    keys = ["kX9vQ2mZr8Lp4TnB7wYc3HsJ", "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B", "q83vEjRWeJq83vASNFZ4kKvN7w=="]
    rows = spark.createDataFrame(list(enumerate(ordinary + keys)), DOCS)
    found = find_secrets(rows, fit_markov(labelled_tokens(docs))).where(F.size("secrets") > 0)
    assert {r["text"] for r in found.collect()} == set(keys)


def test_known_formats_equal_a_plain_search(spark, docs):
    # Made-up credentials, glued together in all ways.
    parts = ["password", "Api_key", "token", ": ", "=", "'", '"', " ", "\n", "hunter22", "abc", "AKIA", "QX7RT5ZZ" * 2, "0a1b2c3d" * 3, "é"]
    pick = random.Random(3)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(400)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS), MarkovModel([0.0] * len(ALPHABET) ** 2))
    for row in found.collect():
        spans = []
        for kind, (_, pattern, group, least) in enumerate(FORMATS):
            plain = pattern if kind != 2 else "[0-9a-f]+"
            spans += [(m.start(), kind, m.end()) for m in re.finditer(plain, row["text"], re.ASCII) if len(m[group]) >= least]
        assert [tuple(s) for s in row["secrets"]] == sorted(spans)


def test_a_text_full_of_secrets_is_scanned_and_masked(spark, docs):
    # Made-up digests.
    lines = [f"{hashlib.sha1(str(k).encode()).hexdigest()}  é{k}.txt" for k in range(20_000)]
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, f"{uuid} {'ACGT' * 9} 3.1415926535897932384626")], DOCS)
    found = find_secrets(rows, fit_markov(labelled_tokens(docs))).withColumn("clean", redact(F.col("text"), F.col("secrets")))
    many, none = found.select(F.size("secrets").alias("n"), "clean").collect()
    assert many["n"] == len(lines) and many["clean"] == "\n".join(f"[SECRET]{line[40:]}" for line in lines)
    assert none["n"] == 0


def test_nothing_to_learn_from_gives_one_score(spark, docs):
    model = fit_toxicity(docs, spark.createDataFrame([(100, None)], "doc_id long, toxic int"))
    scores = {r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() < 0.01


def test_numerals_are_no_letters(spark, docs):
    model = fit_language(docs.withColumn("lang", F.lit("en")))
    texts = ["²", "½ 12", "Ⅷ ①", None, "", "a²"]
    found = predict_language(spark.createDataFrame(list(enumerate(texts)), DOCS), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["und"] * 5 + ["en"]


def test_licences_follow_ordered_rules(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation '
        "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and "
        "to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above "
        "copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    )
    rows = [(1, mit), (2, "Some text\nAll rights reserved.\nReleased under the MIT License."), (3, "No rights"), (4, None)]
    found = {r["doc_id"]: r["licences"] for r in find_licences(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: ["MIT"], 2: ["MIT", "all-rights-reserved"], 3: [], 4: []}


def test_common_licence_statements_are_known(spark):
    assert all(re.search(HINT, sentence) for sentence in SENTENCES.values())
    stated = {
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
        "Licensed under the MIT License (MIT)": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0+\nint main() {": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Frob is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public "
        "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any "
        "later version.": ["AGPL-3.0-or-later"],
        "The library is distributed under the terms of the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "To the public domain under CC0: released under CC0 1.0": ["CC0-1.0"],
        "    GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        "    Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS": ["Apache-2.0"],
        "This is not released under the MIT License.": [],
        "The ship was released under the bridge.": [],
    }
    rows = spark.createDataFrame(list(enumerate(stated)), DOCS)
    assert {r["text"]: sorted(r["licences"]) for r in find_licences(spark, rows).collect()} == stated


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    from sentencepiece import SentencePieceProcessor

    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    more = [(900 + k, " " * k + "x\n" + " " * k) for k in range(20)] + [(950, "\0a \x01"), (951, "def f(x):\n\treturn x")]
    rows = decode_pieces(encode_pieces(docs.union(spark.createDataFrame(more, DOCS)), model, verify=True), model).collect()
    for row in rows:
        assert row["tokens"] == (library.encode(row["text"]) if row["text"] else [])
        assert row["decoded"] == (row["text"] or "") and row["round_trip"]


def test_shards_are_even_gapless_and_stable(spark):
    rows = spark.createDataFrame([(k if k % 50 else None, "s") for k in range(5003)], "id long, shard string")
    eight = {r["id"]: r for r in assign_shards(spark, rows, "id", 8).collect() if r["id"]}
    taken = assign_shards(spark, rows, "id", 8).groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.countDistinct("slot"))
    sizes = [tuple(r)[1:] for r in taken.collect()]
    assert len(sizes) == 8 and sum(s[0] for s in sizes) == 5003 and {s[0] for s in sizes} == {625, 626}
    assert all(low == 0 and high == n - 1 and distinct == n for n, low, high, distinct in sizes)
    nine = {r["id"]: r["shard"] for r in assign_shards(spark, rows, "id", 9).collect() if r["id"]}
    assert sum(nine[k] != eight[k]["shard"] for k in nine) < 0.4 * len(nine)
    assert assign_shards(spark, rows.limit(0), "id", 8).count() == 0


def test_language_is_learnt_and_undetermined_without_letters(spark):
    other = str.maketrans("aeiou", "uoaie")
    rows = [(k, prose(k, 30) if k % 2 else prose(k, 30).translate(other), "xx" if k % 2 else "yy") for k in range(120)]
    labelled = spark.createDataFrame(rows, DOCS + ", lang string")
    model = fit_language(labelled.where("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, None), (501, "", None), (502, "12 !?", None)], labelled.schema)
    found = {r["doc_id"]: r for r in predict_language(labelled.union(odd), model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows if k >= 80)
    assert [found[k]["lang_pred"] for k in (500, 501, 502)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = predict_language(labelled, fit_language(labelled.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_toxic_word_is_learnt(spark):
    rows = [(k, prose(k, 40) + (" blorgish" if k % 4 == 0 else "") + prose(k + 999, 20)) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((found[k] >= 0.5) == (k % 4 == 0) for k in range(200, 300))
    assert 0 <= found[900] == found[901] <= 1
