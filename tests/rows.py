"""Builders for small tweet tables made up for the tests."""

from __future__ import annotations

from chirpflow.schemas import TWEET_SCHEMA

DEFAULT_TIME = "Mon Mar 02 00:00:07 +0000 2026"


def tweet(
    id,
    user="1",
    text="hello #x",
    tags=("x",),
    lang="en",
    created_at=DEFAULT_TIME,
    reply_to=None,
    retweet_of=None,
    fav=1,
    rt=1,
    followers=1,
    screen_name=None,
    description=None,
    id_str="same",
):
    """One raw tweet row; ``retweet_of`` is ``(original id_str, original author id_str)``."""
    rs = None
    if retweet_of is not None:
        rs = (retweet_of[0], (retweet_of[1], f"name{retweet_of[1]}", f"bio{retweet_of[1]}"))
    entities = None if tags is None else ([(t,) for t in tags],)
    user_row = None
    if user is not None:
        user_row = (
            int(user) if str(user).isdigit() else None,
            str(user),
            screen_name if screen_name is not None else f"name{user}",
            description if description is not None else f"bio{user}",
            followers,
        )
    return (
        id,
        str(id) if id_str == "same" else id_str,
        created_at,
        lang,
        text,
        user_row,
        entities,
        int(reply_to) if reply_to is not None and str(reply_to).isdigit() else None,
        None if reply_to is None else str(reply_to),
        rs,
        fav,
        rt,
    )


def tweets_df(spark, rows):
    return spark.createDataFrame(rows, TWEET_SCHEMA)
