"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

# Columns holding JSON text, compared by parsed content.
JSON_COLUMNS = {"freqmap", "data", "value"}


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return _norm(json.loads("[" + value + "]" if value.startswith("{") and "},{" in value else value))
        except ValueError:
            return value
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items() if v is not None))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def canonical(names: list[str], rows) -> Counter:
    out = Counter()
    for row in rows:
        values = list(row)
        out[tuple(_norm(v, n in JSON_COLUMNS) for n, v in zip(names, values))] += 1
    return out


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    names, expected = duckdb_result(sql, folder)
    got_names = spark_df.columns
    assert got_names == names, f"columns differ: {got_names} vs {names}"
    got = canonical(got_names, spark_df.collect())
    want = canonical(names, expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows;"
        f" e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
