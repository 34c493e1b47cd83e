"""Text features of tweets: tokens, stop words, term counts, impact and censoring.

Word lists are tables, so membership is a join: a text's words are exploded,
matched against the list and aggregated back to one row per input row. Spark
chooses the join from the list's size.
A row's other columns travel once, in a row of their own beside those of its
words, which hold only the key; so a long text is not copied for each of its
words, and nothing is joined back. When the input is already partitioned by
its key (as after deduplication by tweet id), Spark adds no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.scores import rounded
from chirpflow.functions.text import alnum_runs, mask_word, strip_urls, words

# Censoring only looks at candidates of at least this many characters.
MIN_CENSOR_LENGTH = 3

# Characters that may not touch a whole-word match in token-mode censoring.
_NOT_ALNUM_BEFORE = "(?<![A-Za-z0-9])"
_NOT_ALNUM_AFTER = "(?![A-Za-z0-9])"


def tokenize(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per word: the ``keep`` columns, ``pos`` (0-based) and ``term``."""
    return df.select(
        *keep, F.posexplode(words(F.col(text))).alias("pos", "term")
    ).withColumn("pos", F.col("pos").cast("int"))


def remove_stop_words(tokens: DataFrame, stop: DataFrame, term: str = "term") -> DataFrame:
    """Tokens whose lower-case form is not a stop word, positions unchanged."""
    sw = stop.select(F.col("word").alias("_stop"))
    return tokens.join(sw, F.lower(F.col(term)) == F.col("_stop"), "left_anti")


def _matched_words(df: DataFrame, found: Column, entries: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``key, _row, _pos, _term, _listed``: each row of ``df`` once, and one row for each of its ``found`` words.

    ``_row`` holds the other columns and is null for words; ``_listed`` tells whether
    a word's lower case is among ``entries``.
    """
    carried = F.struct(*(c for c in df.columns if c not in key))
    nothing = F.lit(None).cast(df.select(carried).schema[0].dataType)
    # Rows without a word get a text of their own to be matched by, so that a join that shuffles spreads them.
    unlisted = F.concat_ws("\n", F.lit(""), *(F.col(k).cast("string") for k in key))
    whole = F.array(F.struct(carried.alias("_row"), F.lit(-1).alias("_pos"), unlisted.alias("_term")))
    each = F.transform(found, lambda w, i: F.struct(nothing.alias("_row"), i.alias("_pos"), w.alias("_term")))
    rows = df.select(*key, F.inline(F.flatten(F.array_compact(F.array(whole, each)))))
    entry = entries.select(F.col("word").alias("_entry"))
    matched = rows.join(entry, F.lower("_term") == F.col("_entry"), "left")
    return matched.withColumn("_listed", F.col("_entry").isNotNull()).drop("_entry")


def _carried(df: DataFrame, key: tuple[str, ...]) -> list[Column]:
    return [F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns]


def term_frequencies(
    df: DataFrame,
    stop: DataFrame,
    text: str = "text",
    out: str = "freqmap",
    fold_case: bool = False,
    key: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Adds ``out``: JSON object of each non-stop word's count in ``text``.

    Keys keep case unless ``fold_case``; they are sorted in code-point order.
    A text without remaining words gives ``{}`` and a null text gives null.
    ``key`` names the columns that tell the rows of ``df`` apart (a tweet id after
    deduplication, or a row number).
    """
    x = _matched_words(df, words(F.col(text)), stop, key)
    kept = F.when(F.col("_row").isNull() & ~F.col("_listed"), F.lower("_term") if fold_case else F.col("_term"))
    row = F.first("_row", ignorenulls=True).alias("_row")
    counts = x.groupBy(*key, kept.alias("_k")).agg(F.count(F.lit(1)).alias("_n"), row)
    entries = F.collect_list(F.when(F.col("_k").isNotNull(), F.struct("_k", "_n")))
    per_row = counts.groupBy(*key).agg(F.array_sort(entries).alias("_e"), row).select(*_carried(df, key), "_e")
    freq = F.when(F.col(text).isNotNull(), F.to_json(F.map_from_entries(F.col("_e"))))
    return per_row.select(*df.columns, freq.alias(out))


def impact_score(
    df: DataFrame,
    stop: DataFrame,
    text: str = "text",
    counters: tuple[str, str, str] = ("favorite_count", "followers_count", "retweet_count"),
    words_out: str = "words",
    out: str = "impact",
    key: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Adds ``words_out`` and ``out``.

    ``words_out`` counts the words left after narrow URL removal whose lower
    case is not a stop word; ``out`` is that count times the sum of the three
    counters, exact in 64-bit integers and given as a double. Null text gives
    null for both; a null counter gives a null impact (so does an overflow).
    ``key`` names the columns that tell the rows of ``df`` apart.
    """
    x = _matched_words(df, words(strip_urls(F.col(text), "narrow")), stop, key)
    counted = F.count_if(F.col("_row").isNull() & ~F.col("_listed")).alias("_w")
    per_row = x.groupBy(*key).agg(counted, F.first("_row", ignorenulls=True).alias("_row")).select(*_carried(df, key), "_w")
    n_words = F.when(F.col(text).isNotNull(), F.col("_w").cast("int"))
    fav, fl, rt = (F.col(c) for c in counters)
    engagement = F.try_add(F.try_add(fav, fl), rt)
    impact = F.try_multiply(n_words.cast("bigint"), engagement).cast("double")
    return per_row.select(*df.columns, n_words.alias(words_out), impact.alias(out))


def _censor_fold(hits: Column, text: Column, mode: str) -> Column:
    if mode == "substring":
        return F.aggregate(
            hits, text, lambda acc, h: F.replace(acc, h["_tok"], mask_word(h["_tok"]))
        )
    if mode == "token":
        spellings = F.array_distinct(F.transform(hits, lambda h: h["_tok"]))
        return F.aggregate(
            spellings,
            text,
            lambda acc, t: F.regexp_replace(
                acc, F.concat(F.lit(_NOT_ALNUM_BEFORE), t, F.lit(_NOT_ALNUM_AFTER)), mask_word(t)
            ),
        )
    raise ValueError(f"unknown censor mode {mode!r}; use 'substring' or 'token'")


def censor(
    df: DataFrame,
    banned: DataFrame,
    text: str = "text",
    out: str = "censored",
    mode: str = "substring",
    key: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Adds ``out``: ``text`` with banned words masked, keeping its length.

    Candidates are ASCII letter-and-digit runs of at least three characters
    whose lower case is banned. ``mode="substring"`` then replaces every
    occurrence of each candidate's exact spelling, in token order, even inside
    other words; ``mode="token"`` masks whole runs only. ``key`` names the
    columns that tell the rows of ``df`` apart.
    """
    long_enough = banned.where(F.length("word") >= MIN_CENSOR_LENGTH)
    x = _matched_words(df, alnum_runs(F.col(text)), long_enough, key)
    hit = F.struct("_pos", F.col("_term").alias("_tok"))
    hits = F.array_sort(F.collect_list(F.when(F.col("_row").isNull() & F.col("_listed"), hit))).alias("_hits")
    per_row = x.groupBy(*key).agg(hits, F.first("_row", ignorenulls=True).alias("_row")).select(*_carried(df, key), "_hits")
    return per_row.select(*df.columns, _censor_fold(F.col("_hits"), F.col(text), mode).alias(out))


def topic_tfidf(
    tweets: DataFrame,
    stop: DataFrame,
    t_from: int,
    t_to: int,
    u_from: int,
    u_to: int,
    text: str = "text",
) -> DataFrame:
    """``term, tf_sum, df, score`` over the tweets in a time and user-id range.

    ``tweets`` has one row per tweet with ``id``, ``text``, ``epoch`` and
    ``user_id``; bounds are inclusive and nulls are out of range. ``N`` counts
    every tweet in range, with or without words, as a scalar subquery that
    Spark runs once. ``score = tf_sum * ln(N / df)``, rounded like all scores.
    """
    chosen = tweets.filter(
        F.col("epoch").between(t_from, t_to) & F.col("user_id").between(u_from, u_to)
    )
    n_tweets = chosen.select(F.count(F.lit(1))).scalar()
    terms = remove_stop_words(tokenize(chosen, text, ("id",)), stop)
    per_tweet = terms.groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_tweet.groupBy("term").agg(
        F.sum("n").alias("tf_sum"), F.count(F.lit(1)).alias("df")
    )
    return per_term.withColumn("score", rounded(F.col("tf_sum") * F.log(n_tweets / F.col("df"))))
