"""Tweet creation times.

Tweets carry times like ``Mon Mar 02 00:00:07 +0000 2026``. The weekday is
skipped unchecked and the rest must match ``MMM dd HH:mm:ss Z yyyy`` exactly;
anything else (ISO strings, one-digit days, trailing text) parses to null and
the row stays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a tweet time after its four-character weekday prefix.
TWEET_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_tweet_time(col: Column) -> Column:
    """Timestamp of a tweet time string, null when it does not parse."""
    rest = col.substr(F.lit(5), F.greatest(F.length(col) - 4, F.lit(0)))
    return F.when(rest.rlike("^[A-Z][a-z]{2} "), F.try_to_timestamp(rest, F.lit(TWEET_TIME_PATTERN)))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC; independent of the session time zone."""
    return F.unix_seconds(ts)
