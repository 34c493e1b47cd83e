"""Reference SQL (DuckDB) for the text, word-list, loader and audit queries.

DuckDB's regular expressions have no look-around, so whole-word censoring is
stated by splitting the text into letter-and-digit runs and the rest.
"""

from chirpflow.plans.graph_sql import TWEET_TIME_SQL, UNICODE_LOWER_SQL

# Same word rules as the Spark job, in RE2 syntax.
WORD_RE = "[A-Za-z0-9''-]*[A-Za-z][A-Za-z0-9''-]*"
ALNUM_RE = "[A-Za-z0-9]+"
PIECE_RE = "[A-Za-z0-9]+|[^A-Za-z0-9]+"
NARROW_URL_RE = "(?:https?|ftp)://[^\\\\trn /$.?#][^\\\\trn ]*"
FULL_URL_RE = "(?:https?|ftp)://[^ \\t\\n\\x0B\\f\\r/$.?#][^ \\t\\n\\x0B\\f\\r]*"

STOP_CTE = """stop AS (SELECT DISTINCT lower(regexp_replace(word, '\\r$', '')) AS word FROM stop_words)"""
STOP_LIST_CTE = STOP_CTE + """,
stop_list AS (SELECT list(word) AS sw FROM stop)"""
BANNED_CTE = """banned AS (
  SELECT DISTINCT lower(translate(regexp_replace(word, '\\r$', ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
    'NOPQRSTUVWXYZABCDEFGHIJKLMnopqrstuvwxyzabcdefghijklm')) AS word
  FROM banned_words
),
banned_list AS (SELECT list(word) AS bw FROM banned)"""

TEXT_BASE_CTE = (
    """text_base AS (
  SELECT id, created_at, text, struct_extract("user", 'id') AS user_id,
    struct_extract("user", 'followers_count') AS followers_count, favorite_count, retweet_count
  FROM raw_tweets
  WHERE lang = 'en' AND id IS NOT NULL AND id_str IS NOT NULL
    AND struct_extract("user", 'id') IS NOT NULL AND struct_extract("user", 'id_str') IS NOT NULL
    AND text IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at NULLS FIRST, text NULLS FIRST, user_id NULLS FIRST, followers_count NULLS FIRST,
             favorite_count NULLS FIRST, retweet_count NULLS FIRST) = 1
)"""
)


def _mask(t: str) -> str:
    return f"(left({t}, 1) || repeat('*', length({t}) - 2) || right({t}, 1))"


def _censor_substring(text: str) -> str:
    hits = (
        f"list_filter(regexp_extract_all({text}, '{ALNUM_RE}'), "
        f"lambda t: length(t) >= 3 AND list_contains(bw, lower(t)))"
    )
    return f"list_reduce(list_prepend({text}, {hits}), lambda acc, h: replace(acc, h, {_mask('h')}))"


def _censor_token(text: str) -> str:
    pieces = f"regexp_extract_all({text}, '{PIECE_RE}')"
    masked = (
        f"list_transform({pieces}, lambda p: CASE WHEN length(p) >= 3 AND regexp_full_match(p, '{ALNUM_RE}') "
        f"AND list_contains(bw, lower(p)) THEN {_mask('p')} ELSE p END)"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN array_to_string({masked}, '') END"


def _kept_words(text: str) -> str:
    return f"list_filter(regexp_extract_all({text}, '{WORD_RE}'), lambda w: NOT list_contains(sw, lower(w)))"


def _freqmap(text: str, fold: bool) -> str:
    term = "lower(k)" if fold else "k"
    return (
        f"CASE WHEN {text} IS NOT NULL THEN '{{' || coalesce((SELECT string_agg(CAST(to_json(t) AS VARCHAR) || ':' || c, ',' ORDER BY t) "
        f"FROM (SELECT {term} AS t, count(*) AS c FROM unnest({_kept_words(text)}) AS u(k) GROUP BY 1)), '') || '}}' END"
    )


def _impact_words(text: str) -> str:
    stripped = f"regexp_replace({text}, '{NARROW_URL_RE}', '', 'g')"
    return f"CASE WHEN {text} IS NOT NULL THEN CAST(len({_kept_words(stripped)}) AS INTEGER) END"


def _impact(words: str, fav: str, fl: str, rt: str) -> str:
    return f"CAST(CAST({words} AS BIGINT) * ({fav} + {fl} + {rt}) AS DOUBLE)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STRIP_URLS_NARROW_SQL = (
    f"SELECT id, text, regexp_replace(text, '{NARROW_URL_RE}', '', 'g') AS stripped FROM raw_tweets"
)
STRIP_URLS_FULL_SQL = (
    f"SELECT id, text, regexp_replace(text, '{FULL_URL_RE}', '', 'g') AS stripped FROM raw_tweets"
)

TOKENIZE_TWEETS_SQL = f"""SELECT id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS term
FROM (SELECT id, regexp_extract_all(text, '{WORD_RE}') AS w FROM raw_tweets)"""

REMOVE_STOP_WORDS_SQL = (
    _with(STOP_CTE)
    + f"""SELECT id, pos, term FROM (
  SELECT id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS term
  FROM (SELECT id, regexp_extract_all(text, '{WORD_RE}') AS w FROM raw_tweets)
) WHERE lower(term) NOT IN (SELECT word FROM stop)"""
)

TERM_FREQUENCIES_SQL = (
    _with(STOP_LIST_CTE) + f"SELECT id, {_freqmap('text', False)} AS freqmap FROM raw_tweets, stop_list"
)
TERM_FREQUENCIES_FOLDED_SQL = (
    _with(STOP_LIST_CTE) + f"SELECT id, {_freqmap('text', True)} AS freqmap FROM raw_tweets, stop_list"
)

IMPACT_SCORE_SQL = (
    _with(STOP_LIST_CTE)
    + f"""SELECT id, words, {_impact('words', 'favorite_count', 'followers_count', 'retweet_count')} AS impact
FROM (SELECT id, {_impact_words('text')} AS words, favorite_count,
        struct_extract("user", 'followers_count') AS followers_count, retweet_count
      FROM raw_tweets, stop_list)"""
)

CENSOR_SUBSTRING_SQL = (
    _with(BANNED_CTE) + f"SELECT id, text, {_censor_substring('text')} AS censored FROM raw_tweets, banned_list"
)
CENSOR_TOKENS_SQL = (
    _with(BANNED_CTE) + f"SELECT id, text, {_censor_token('text')} AS censored FROM raw_tweets, banned_list"
)

ENGAGEMENT_COUNTERS_SQL = (
    _with(TEXT_BASE_CTE)
    + """SELECT favorite_count AS fav_cnt, id, created_at AS ts, followers_count AS fl_cnt,
  retweet_count AS rt_cnt, text AS tweet FROM text_base"""
)

BUILD_TEXT_FEATURES_SQL = (
    _with(TEXT_BASE_CTE, STOP_LIST_CTE, BANNED_CTE)
    + f"""SELECT favorite_count AS fav_cnt, id, followers_count AS fl_cnt, retweet_count AS rt_cnt, text AS tweet,
  CAST(epoch({TWEET_TIME_SQL.format(c="created_at")}) AS BIGINT) AS epochtime,
  {_censor_substring('text')} AS censored,
  {_impact(_impact_words('text'), 'favorite_count', 'followers_count', 'retweet_count')} AS imapctscore,
  {_freqmap('text', False)} AS freqmap
FROM text_base, stop_list, banned_list"""
)

TOPIC_TFIDF_SQL = (
    _with(TEXT_BASE_CTE, STOP_LIST_CTE)
    + f""", chosen AS (
  SELECT id, text FROM (
    SELECT id, text, user_id, CAST(epoch({TWEET_TIME_SQL.format(c="created_at")}) AS BIGINT) AS e FROM text_base
  ) WHERE e BETWEEN 1773014400 AND 1773619199 AND user_id BETWEEN 0 AND 9223372036854775807
),
terms AS (
  SELECT id, unnest({_kept_words('text')}) AS term FROM chosen, stop_list
),
per_tweet AS (SELECT id, term, count(*) AS n FROM terms GROUP BY id, term)
SELECT term, CAST(sum(n) AS BIGINT) AS tf_sum, count(*) AS df,
  round(sum(n) * ln((SELECT count(*) FROM chosen) / count(*)), 10) AS score
FROM per_tweet GROUP BY term"""
)

DAILY_TOPICS_SQL = (
    _with(STOP_LIST_CTE, BANNED_CTE)
    + f""", captures AS (
  SELECT id, text, created_at, CAST({TWEET_TIME_SQL.format(c="created_at")} AS DATE) AS day,
    {_impact(_impact_words('text'), 'favorite_count', 'struct_extract("user", \'followers_count\')', 'retweet_count')} AS impact
  FROM raw_tweets, stop_list
  WHERE lang = 'en' AND id IS NOT NULL AND id_str IS NOT NULL AND retweeted_status IS NULL
    AND struct_extract("user", 'id') IS NOT NULL AND struct_extract("user", 'id_str') IS NOT NULL AND text IS NOT NULL
),
tweets AS (
  SELECT * FROM captures WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY impact DESC NULLS LAST, text, created_at) = 1
),
words AS (
  SELECT id, day, impact, unnest({_kept_words(f"regexp_replace(text, '{FULL_URL_RE}', '', 'g')")}) AS term FROM tweets, stop_list
),
terms AS (
  SELECT day, term, round(count(*) * ln((SELECT count(*) FROM tweets t WHERE t.day = words.day) / count(DISTINCT id)), 6) AS score
  FROM words GROUP BY day, term
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, term) AS INTEGER) AS term_rank FROM terms
  QUALIFY term_rank <= 10
),
listed AS (
  SELECT day, term_rank, term, score, id,
    CAST(row_number() OVER (PARTITION BY day, term ORDER BY impact DESC NULLS LAST, id) AS INTEGER) AS tweet_rank
  FROM (SELECT DISTINCT day, term, id, impact FROM words) JOIN top USING (day, term) QUALIFY tweet_rank <= 3
)
SELECT l.day, term_rank, term, score, tweet_rank, id, {_censor_substring('text')} AS censored, impact
FROM listed l JOIN tweets USING (id), banned_list"""
)

LOAD_STOP_WORDS_SQL = _with(STOP_CTE) + "SELECT word FROM stop"
LOAD_POPULAR_TAGS_SQL = (
    "SELECT DISTINCT " + UNICODE_LOWER_SQL.format(c="regexp_replace(tag, '\\r$', '')") + " AS tag FROM popular_tags"
)
DECODE_BANNED_WORDS_SQL = _with(BANNED_CTE) + "SELECT word FROM banned"

CELL_FIELDS_CTE = """parsed AS (
  SELECT source_file, line, f,
    CASE WHEN list_position(list_transform(list_reverse(f), lambda x: x <> ''), true) IS NULL THEN 0
         ELSE len(f) - list_position(list_transform(list_reverse(f), lambda x: x <> ''), true) + 1 END AS n
  FROM (SELECT source_file, line, string_split(line, '~|~') AS f FROM cell_lines)
),
classified AS (
  SELECT source_file, line,
    CASE WHEN n < 2 THEN 'too few fields' WHEN n > 2 THEN 'too many fields'
         WHEN length(f[1]) <= 1 THEN 'empty key' END AS reason,
    substr(f[1], 2) AS row_key, substr(f[2], 1, length(f[2]) - 1) AS value
  FROM parsed
)"""

READ_CELL_LINES_SQL = (
    _with(CELL_FIELDS_CTE) + "SELECT source_file, row_key, value FROM classified WHERE reason IS NULL"
)
CELL_LINE_REJECTS_SQL = (
    _with(CELL_FIELDS_CTE) + "SELECT source_file, line, reason FROM classified WHERE reason IS NOT NULL"
)
LOAD_CONTACT_CELLS_SQL = (
    _with(CELL_FIELDS_CTE)
    + """SELECT row_key, 'cf' AS family, 'data' AS qualifier, max(value) AS value
FROM classified WHERE reason IS NULL GROUP BY row_key"""
)

COLUMN_HEAD_SQL = """SELECT CAST(row_number() OVER (ORDER BY tweet_id) AS INTEGER) AS rank, tweet_id
FROM score_claims ORDER BY tweet_id LIMIT 10"""

SAMPLE_CLAIMS_SQL = """SELECT tweet_id, created_at, user_id, censored_text, impact_score FROM score_claims
ORDER BY md5('42' || tweet_id), created_at NULLS FIRST, user_id NULLS FIRST,
  censored_text NULLS FIRST, impact_score NULLS FIRST
LIMIT 10"""

_CLAIMS = """claims AS (
  SELECT tweet_id,
    CASE WHEN regexp_full_match(trim(tweet_id, ' \t\n\r\x0B\f'), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(tweet_id, ' \t\n\r\x0B\f') AS BIGINT) END AS id,
    CASE WHEN isfinite(TRY_CAST(impact_score AS DOUBLE)) THEN TRY_CAST(impact_score AS DOUBLE) END AS expected
  FROM {source}
)"""

_RECONCILE = (
    """actual AS (
  SELECT id, """
    + _impact(_impact_words("text"), "favorite_count", "followers_count", "retweet_count")
    + """ AS actual
  FROM text_base, stop_list
)
SELECT c.tweet_id, c.id, c.expected, a.actual,
  CASE WHEN a.id IS NULL THEN 'missing'
       WHEN c.expected IS NULL AND a.actual IS NULL THEN 'match'
       WHEN abs(c.expected - a.actual) <= 1e-9 * greatest(abs(c.expected), abs(a.actual)) THEN 'match'
       ELSE 'mismatch' END AS status
FROM claims c LEFT JOIN actual a ON a.id = c.id"""
)

RECONCILE_SCORES_SQL = (
    _with(TEXT_BASE_CTE, STOP_LIST_CTE, _CLAIMS.format(source="score_claims")) + "," + _RECONCILE
)

AUDIT_IMPACT_SCORES_SQL = (
    _with(
        TEXT_BASE_CTE,
        STOP_LIST_CTE,
        "sample AS (" + SAMPLE_CLAIMS_SQL + ")",
        _CLAIMS.format(source="sample"),
    )
    + ","
    + _RECONCILE
)

TEXT_SQL = {
    "strip_urls_narrow": STRIP_URLS_NARROW_SQL,
    "strip_urls_full": STRIP_URLS_FULL_SQL,
    "tokenize_tweets": TOKENIZE_TWEETS_SQL,
    "remove_stop_words": REMOVE_STOP_WORDS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "term_frequencies_folded": TERM_FREQUENCIES_FOLDED_SQL,
    "impact_score": IMPACT_SCORE_SQL,
    "censor_substring": CENSOR_SUBSTRING_SQL,
    "censor_tokens": CENSOR_TOKENS_SQL,
    "engagement_counters": ENGAGEMENT_COUNTERS_SQL,
    "build_text_features": BUILD_TEXT_FEATURES_SQL,
    "topic_tfidf": TOPIC_TFIDF_SQL,
    "daily_topics": DAILY_TOPICS_SQL,
    "load_stop_words": LOAD_STOP_WORDS_SQL,
    "load_popular_tags": LOAD_POPULAR_TAGS_SQL,
    "decode_banned_words": DECODE_BANNED_WORDS_SQL,
    "read_cell_lines": READ_CELL_LINES_SQL,
    "cell_line_rejects": CELL_LINE_REJECTS_SQL,
    "load_contact_cells": LOAD_CONTACT_CELLS_SQL,
    "column_head": COLUMN_HEAD_SQL,
    "sample_claims": SAMPLE_CLAIMS_SQL,
    "reconcile_scores": RECONCILE_SCORES_SQL,
    "audit_impact_scores": AUDIT_IMPACT_SCORES_SQL,
}
