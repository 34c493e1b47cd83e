"""Pair score formulas as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shared-tag mass above which the hashtag score starts to grow.
HASHTAG_SCORE_THRESHOLD = 10

# Topic scores are rounded to this many decimal places. Math libraries disagree in
# the last bit of ln (Java's StrictMath and C's libm differ on about 1% of
# inputs); rounding far below any meaningful difference makes results
# reproducible across engines.
SCORE_DECIMALS = 10


def rounded(score: Column) -> Column:
    return F.round(score, SCORE_DECIMALS)


def interaction_score(replies: Column, retweets: Column) -> Column:
    """ln(1 + 2 * replies + retweets); a missing count is 0."""
    weighted = 2 * F.coalesce(replies, F.lit(0)) + F.coalesce(retweets, F.lit(0))
    return F.log(1 + weighted.cast("double"))


def hashtag_score(m: Column) -> Column:
    """1 + ln(m - 9) when m > 10, otherwise 1 (also for a null m)."""
    return F.when(
        m > HASHTAG_SCORE_THRESHOLD,
        1 + F.log((m - (HASHTAG_SCORE_THRESHOLD - 1)).cast("double")),
    ).otherwise(F.lit(1.0))
