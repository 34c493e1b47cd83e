"""Declared schemas of the raw inputs.

Declaring the tweet schema instead of inferring it saves an inference pass over
the input, keeps nested column pruning working for Parquet, and keeps
``retweeted_status`` resolvable in a batch that holds no retweets.
"""

from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

HASHTAG_SCHEMA = T.StructType([T.StructField("text", T.StringType())])

ENTITIES_SCHEMA = T.StructType(
    [T.StructField("hashtags", T.ArrayType(HASHTAG_SCHEMA))]
)

RETWEETED_USER_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

RETWEETED_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("user", RETWEETED_USER_SCHEMA),
    ]
)

TWEET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER_SCHEMA),
        T.StructField("entities", ENTITIES_SCHEMA),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("in_reply_to_user_id_str", T.StringType()),
        T.StructField("retweeted_status", RETWEETED_STATUS_SCHEMA),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
    ]
)

TWEET_COLUMNS = [f.name for f in TWEET_SCHEMA.fields]

SIGHTING_SCHEMA = T.StructType(
    [
        T.StructField("user_id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tweet_id_str", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

TEXT_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("fav_cnt", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("fl_cnt", T.LongType()),
        T.StructField("rt_cnt", T.LongType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("epochtime", T.LongType()),
        T.StructField("censored", T.StringType()),
        T.StructField("imapctscore", T.DoubleType()),
        T.StructField("freqmap", T.StringType()),
    ]
)
