"""Near duplicates, repeated passages and embeddings against brute force on small tables."""

from __future__ import annotations

import math
import re

import numpy as np

from chirpflow.llm.components import connected_components
from chirpflow.llm.embeddings import close_pairs, near_duplicate_vectors
from chirpflow.llm.minhash import near_duplicate_documents
from chirpflow.llm.repeats import remove_repeats
from tests.llm.rows import documents, prose

DOCS = "doc_id long, text string"


def roots(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(k + 1, k) for k in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4), (None, 3)]
    found = dict(connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a and a != b]
    assert found == roots({n for link in real for n in link}, real)


def test_components_of_no_links(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    docs = documents()
    sets = {}
    for doc, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = roots(sets, links)
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS + ", component string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_documents(spark, frame).collect()}
    assert len(set(root.values())) < len(docs) - 10
    assert found == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_documents(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_bytes_equal_brute_force(spark):
    seen, wanted = set(), {}
    for doc, text in documents():
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + i for k, s in enumerate(strings) if s in seen for i in range(50)}
        seen.update(strings)
        spans = sum(k - 1 not in gone for k in gone)
        wanted[doc] = (len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone))
    frame = spark.createDataFrame(documents(), DOCS)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(spark, frame).collect()}
    assert found == wanted


def test_repeats_of_odd_rows(spark):
    text = prose(7, 60)
    rows = [(1, text), (1, text), (None, text), (2, "x" * 400), (3, "x" * 70), (3, text), (4, None)]
    found = [(r["doc_id"], r["n_bytes"], r["n_removed"]) for r in remove_repeats(spark, spark.createDataFrame(rows, DOCS)).collect()]
    size = len(text)
    assert sorted(found, key=str) == sorted(
        [(1, size, 0), (1, size, 0), (None, size, 0), (2, 400, 0), (3, 70, 70), (3, size, size), (4, 0, 0)], key=str
    )
    assert remove_repeats(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 16))
    vectors = [centres[k % 6] + pick.normal(size=16) * 0.1 * (k % 5) for k in range(120)]
    rows = [(k, v.tolist(), k % 6 // 2) for k, v in enumerate(vectors)] + [(200 + k, vectors[7].tolist(), 0) for k in range(9)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] + [1.0] * 15]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)] + [(400, vectors[0].tolist(), None)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 300}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    root = roots([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(spark, frame, tile=16).collect()}
    assert links and found == {i: (sum(i in link for link in links), root[i]) for i in root}


def test_quantised_search_misses_no_pair():
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(300, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    i, j = close_pairs(vectors, vectors, 0.8)
    assert set(zip(i, j)) == set(zip(*np.nonzero(unit @ unit.T >= 0.8)))
