"""Spot checks: a quick look at a column, repeatable samples and reconciliation.

Samples and heads are top-k selections (``orderBy`` followed by ``limit``),
which Spark runs as a per-task top-k merged at the end, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest relative difference at which two scores still match.
MATCH_TOLERANCE = 1e-9

_BLANK_EDGES = r"^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"


def column_head(df: DataFrame, column: str, n: int) -> DataFrame:
    """``rank, column``: the ``n`` smallest values in code-point order, repeats kept."""
    head = df.select(column).orderBy(F.col(column).asc_nulls_first()).limit(n)
    ranked = head.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(column).asc_nulls_first())).cast("int")
    )
    return ranked.select("rank", column)


def sample_records(
    df: DataFrame, n: int, seed: str, key: str, tiebreak: list[str]
) -> DataFrame:
    """``n`` rows with the smallest MD5 of ``seed`` followed by ``key``.

    Repeatable without replacement; ties go to ``tiebreak`` ascending, nulls
    first. Repeated input rows are separate rows and both may be drawn.
    """
    digest = F.md5(F.concat(F.lit(seed), F.col(key)))
    order = [digest.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return df.orderBy(*order).limit(n)


# A decimal number, with or without a fraction and an exponent.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def claim_id(col: F.Column) -> F.Column:
    """A claimed tweet id without surrounding white space, as a 64-bit integer or null."""
    bare = F.regexp_replace(col, _BLANK_EDGES, "")
    return F.when(bare.rlike(_INTEGER), bare.try_cast("bigint"))


def claim_score(col: F.Column) -> F.Column:
    """A claimed score as a double; null if null, empty or not a finite number."""
    value = F.when(col.rlike(_DECIMAL), col.try_cast("double"))
    return F.when(F.abs(value) != float("inf"), value)


def reconcile_scores(
    claims: DataFrame, actual: DataFrame, claim_key: str = "tweet_id", claim_value: str = "impact_score"
) -> DataFrame:
    """``tweet_id, id, expected, actual, status`` for every claim row.

    ``actual`` has one row per ``id`` with column ``actual``. Status is
    ``missing`` without such a row, ``match`` when both scores are null or
    within a relative difference of 1e-9, and ``mismatch`` otherwise.
    """
    c = claims.select(
        F.col(claim_key).alias("tweet_id"),
        claim_id(F.col(claim_key)).alias("id"),
        claim_score(F.col(claim_value)).alias("expected"),
    )
    a = actual.select("id", "actual", F.lit(True).alias("_found"))
    joined = c.join(a, "id", "left")
    exp, act = F.col("expected"), F.col("actual")
    close = F.abs(exp - act) <= MATCH_TOLERANCE * F.greatest(F.abs(exp), F.abs(act))
    status = (
        F.when(F.col("_found").isNull(), F.lit("missing"))
        .when(exp.isNull() & act.isNull(), F.lit("match"))
        .when(F.coalesce(close, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("tweet_id", "id", "expected", "actual", status.alias("status"))
