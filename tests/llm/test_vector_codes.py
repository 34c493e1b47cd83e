"""Vector codes, compared with plain rounds over all vectors and entries."""

from __future__ import annotations

import numpy as np
import pytest

from chirpflow.llm.vector_codes import compress_vectors, embedding_codes, hilbert_keys, restored

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def vectors(length: int) -> list[tuple]:
    random = np.random.default_rng(4)
    centres = random.normal(size=(9, length))
    rows = [(7 + k, (centres[k % 9] + random.normal(size=length) * 0.2).tolist(), k % 3 or None, "x") for k in range(700)]
    rows += [rows[0], rows[0], (7000, rows[1][1], 1, None), (7001, [0.0] * length, 1, None), (7002, [3000.0] * length, 2, None)]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] * length, [1.0] * (length + 8)]
    return rows + [(8000 + k, v, 1, None) for k, v in enumerate(odd)]


def plain_codes(rows: list[tuple], length: int, parts: int, entries: int, rounds: int):
    kept = sorted((r for r in rows if r[0] < 8000), key=lambda r: r[0])
    data = np.floor(np.array([r[1] for r in kept], dtype=np.float32).astype(np.float64) * 4096).astype(np.int64)
    data = data.reshape(len(kept), parts, length // parts)
    books = data[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part, entry in np.ndindex(parts, entries) if step < rounds else ():
            mine = data[codes[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    errors = apart.min(axis=2).sum(axis=1)
    return sorted((r[0], r[2] or 0, bytes(c.astype(np.uint8)).hex(), int(e)) for r, c, e in zip(kept, codes, errors)), books


@pytest.mark.parametrize(("length", "parts", "entries"), [(64, 8, 16), (6, 2, 5)])
def test_codes_equal_plain_rounds(spark, monkeypatch, length, parts, entries):
    monkeypatch.setattr("chirpflow.llm.vector_codes.CHUNK", 150)
    rows = vectors(length)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, books = compress_vectors(spark, table, parts=parts, entries=entries)
    expected, plain_books = plain_codes(rows, length, parts, entries, 6)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r[0], r[1] or 0, r[2], r[3]) for r in found.collect()) == expected
    assert (books == plain_books).all()
    back = found.join(table.select("vec_id", "embedding"), "vec_id").select("error", "embedding", restored(found.code, books).alias("near"))
    for row in back.limit(50).collect():
        apart = ((np.array(row["embedding"]) - np.array(row["near"])) ** 2).sum()
        assert apart <= (row["error"] ** 0.5 / 4096 + length**0.5 / 4096) ** 2


def test_tables_without_vectors_give_no_rows(spark, scratch):
    spark.createDataFrame([(1, None, 1, "x"), (2, [], 1, "x")], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = embedding_codes(spark, scratch)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.count() == 0


def test_errors_add_up_by_label(spark, scratch):
    spark.createDataFrame(vectors(16), SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    rows = embedding_codes(spark, scratch).collect()
    labels, totals = {r[0]: r[2] for r in vectors(16)}, {}
    for row in rows:
        totals[labels[row["vec_id"]]] = totals.get(labels[row["vec_id"]], 0) + row["error"]
    assert all(r["label_error"] == totals[labels[r["vec_id"]]] for r in rows) and len(totals) == 3


def test_the_curve_visits_neighbouring_cells():
    places = np.array([(x, y) for x in range(8) for y in range(8)]) * 9362  # fills the 16 bits of each axis evenly
    order = places[np.argsort(hilbert_keys(places))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 9362).all()
