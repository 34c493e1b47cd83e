"""Sources: loader lines and cells, JSON dump ingest, CSV, stored stages."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from chirpflow.plans.ingest import ingest_files
from chirpflow.schemas import TWEET_SCHEMA
from chirpflow.sources import stages
from chirpflow.sources.csv import read_headerless_csv, write_headerless_csv
from chirpflow.sources.tweets import malformed_tweet_lines, parse_tweet_lines, tweet_lines
from chirpflow.plans.loader import load_cells
from tests.conftest import data_folder

LINES = [
    ("a", "[7~|~abc]"),
    ("a", "plain"),
    ("a", "[7~|~"),
    ("a", ""),
    ("a", "~|~abc]"),
    ("a", "[7~|~a]~|~b]"),
    ("b", "[8~|~a]"),
    ("b", "[8~|~b]"),
    ("b", "~|~|~"),
    ("b", "[9~|~]"),
    ("b", "[9~|~x]~|~~|~"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line string")


def test_cells_keep_greatest_value_and_are_stored(spark, lines, scratch):
    stored = load_cells(spark, lines, scratch)
    got = {r.row_key: (r.family, r.qualifier, r.value) for r in stored.collect()}
    assert got == {"7": ("cf", "data", "abc"), "8": ("cf", "data", "b"), "9": ("cf", "data", "x")}
    assert stages.is_complete(spark, f"{scratch}/rejects")


# --- JSON ingest, checked against a direct reading of each line ---------------

_MIN, _MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(name)


def _typed(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "long":
        ok = isinstance(value, int) and not isinstance(value, bool) and _MIN <= value <= _MAX
        return value if ok else None
    if name == "string":
        return value if isinstance(value, str) else None
    if name == "struct":
        if not isinstance(value, dict):
            return None
        return tuple(_typed(value.get(f.name), f.dataType) for f in dtype.fields)
    if name == "array":
        if not isinstance(value, list):
            return None
        return tuple(_typed(v, dtype.elementType) for v in value)
    raise TypeError(name)


def expected_ingest(rows):
    good, bad = [], []
    for source_file, line_no, line in rows:
        try:
            doc = json.loads(line, parse_constant=_reject_constant)
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            good.append((source_file, line_no, *(_typed(doc.get(f.name), f.dataType) for f in TWEET_SCHEMA.fields)))
        else:
            bad.append((source_file, line_no, line))
    return good, bad


def _as_tuples(value):
    if hasattr(value, "asDict"):
        return tuple(_as_tuples(v) for v in value)
    if isinstance(value, list):
        return tuple(_as_tuples(v) for v in value)
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_direct_reading(spark, scale):
    lines = tweet_lines(spark, data_folder(scale))
    want_good, want_bad = expected_ingest([tuple(r) for r in lines.collect()])
    got_good = [_as_tuples(r) for r in parse_tweet_lines(lines).collect()]
    got_bad = [tuple(r) for r in malformed_tweet_lines(lines).collect()]
    assert sorted(got_bad) == sorted(want_bad)
    assert sorted(got_good, key=repr) == sorted(want_good, key=repr)
    assert len(got_good) + len(got_bad) == lines.count()


def test_ingest_files_plain_split_and_gzip(spark, scratch):
    # Made-up dump lines, including junk and a truncated object.
    body = [json.dumps({"id": i, "id_str": str(i), "text": "x" * 50}) for i in range(400)]
    body[3] = "not json"
    body[7] = '{"id": 1'
    body[9] = "[]"
    plain = os.path.join(scratch, "dump-plain.json")
    with open(plain, "w") as fh:
        fh.write("\n".join(body) + "\n")
    with gzip.open(os.path.join(scratch, "dump-zip.json.gz"), "wt") as fh:
        fh.write("\n".join(body[:50]) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        good, bad = ingest_files(spark, scratch)
        rows = good.select("source_file", "line_no", "id").collect()
        bad_rows = bad.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    plain_rows = {r.line_no: r.id for r in rows if r.source_file.endswith("dump-plain.json")}
    assert len(plain_rows) == 397
    assert all(plain_rows[n] == n for n in plain_rows)
    zipped = {r.line_no for r in rows if r.source_file.endswith(".gz")}
    assert zipped == set(range(50)) - {3, 7, 9}
    assert sorted((r.line_no, r.line) for r in bad_rows if r.source_file.endswith("plain.json")) == [
        (3, "not json"),
        (7, '{"id": 1'),
        (9, "[]"),
    ]


def test_headerless_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("1", "a,b"), ("2", None)], "x string, y string")
    write_headerless_csv(df, f"{scratch}/csv")
    back = read_headerless_csv(spark, f"{scratch}/csv")
    assert back.columns == ["_c0", "_c1"]
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a,b"), ("2", None)]


def test_materialize_builds_once(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    path = f"{scratch}/stage"
    assert stages.materialize(spark, path, build).count() == 3
    assert stages.materialize(spark, path, build).count() == 3
    assert calls == [1]
