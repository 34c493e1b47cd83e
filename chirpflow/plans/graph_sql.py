"""Reference SQL (DuckDB) for the graph queries, used to test them.

Each constant is a complete query over views named after the input tables.
Shared steps are common table expressions built from the fragments below.
Times are converted to UTC ``TIMESTAMP`` values; where a query keeps one row
per tweet id, the surviving row is the first when ordered by the other
columns, nulls first, as in the Spark job.
"""

# Scores are rounded to 10 decimal places, as in the Spark job.

# Tweet time text to a UTC timestamp; anything but the exact pattern is null.
TWEET_TIME_SQL = """CASE WHEN regexp_full_match(substr({c}, 5),
    '[A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
  THEN timezone('UTC', try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y')) END"""

# Lower case with Unicode's full mapping of U+0130 (capital I with dot above) to
# "i" plus U+0307, which Spark applies and DuckDB's simple mapping does not.
UNICODE_LOWER_SQL = "lower(replace({c}, '\u0130', 'i\u0307'))"

TAGGED_TWEETS_CTE = """tagged AS (
  SELECT * FROM raw_tweets
  WHERE lang IN ('en', 'ar', 'fr', 'in', 'pt', 'es', 'tr', 'ja')
    AND id IS NOT NULL AND id_str IS NOT NULL
    AND struct_extract("user", 'id') IS NOT NULL
    AND struct_extract("user", 'id_str') IS NOT NULL
    AND text IS NOT NULL AND created_at IS NOT NULL
    AND struct_extract(entities, 'hashtags') IS NOT NULL
    AND len(struct_extract(entities, 'hashtags')) > 0
)"""

VALID_TWEETS_CTE = """valid AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY id_str NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, text NULLS FIRST,
             favorite_count NULLS FIRST, retweet_count NULLS FIRST) = 1
)"""

CLEAN_TWEETS_CTE = (
    """clean AS (
  SELECT id, id_str,
    struct_extract("user", 'id') AS user_id,
    struct_extract("user", 'id_str') AS user_id_str,
    text AS content,
    list_filter(list_transform(struct_extract(entities, 'hashtags'), lambda h: struct_extract(h, 'text')),
                lambda t: t IS NOT NULL) AS hashtags,
    in_reply_to_user_id AS replier_user_id,
    in_reply_to_user_id_str AS replier_id_str,
    retweeted_status,
    struct_extract(retweeted_status, 'id_str') AS retweet_id_str,
    struct_extract(struct_extract(retweeted_status, 'user'), 'id_str') AS org_auth_str,
    """
    + TWEET_TIME_SQL.format(c="created_at")
    + """ AS created_at
  FROM valid
)"""
)

EVENTS_CTE = """{name} AS (
  SELECT least(user_id_str, {other}) AS uid, greatest(user_id_str, {other}) AS cid,
    created_at AS ts_tw, content AS tweet, hashtags, id AS tweet_id,
    TRY_CAST(id_str AS BIGINT) AS casted_id
  FROM clean WHERE {other} IS NOT NULL
)"""

SUMMARY_CTE = """{name} AS (
  SELECT uid, cid, count(*) AS count,
    first(tweet ORDER BY ts_tw DESC NULLS LAST, casted_id DESC NULLS LAST, tweet_id DESC) AS tweet,
    first(ts_tw ORDER BY ts_tw DESC NULLS LAST, casted_id DESC NULLS LAST, tweet_id DESC) AS ts_tw,
    first(tweet_id ORDER BY ts_tw DESC NULLS LAST, casted_id DESC NULLS LAST, tweet_id DESC) AS tweet_id,
    string_agg(tweet, ':::' ORDER BY ts_tw ASC NULLS FIRST, tweet_id ASC) AS tw_list,
    string_agg(array_to_string(hashtags, ','), ':::' ORDER BY ts_tw ASC NULLS FIRST, tweet_id ASC) AS ht_list
  FROM {events} GROUP BY uid, cid
)"""

MERGED_CTE = """merged AS (
  SELECT uid, cid,
    r.count AS rp_count, r.tweet AS rp_tw, r.ts_tw AS rp_ts, r.tweet_id AS rp_id,
    r.tw_list AS rp_twlist, r.ht_list AS rp_htlist,
    t.count AS rt_count, t.tweet AS rt_tw, t.ts_tw AS rt_ts, t.tweet_id AS rt_id,
    t.tw_list AS rt_twlist, t.ht_list AS rt_htlist
  FROM reply_summary r FULL OUTER JOIN retweet_summary t USING (uid, cid)
)"""

BAGS_CTE = """bags AS (
  SELECT user_id_str, flatten(list(hashtags ORDER BY created_at ASC NULLS FIRST, id ASC)) AS hash
  FROM clean GROUP BY user_id_str
)"""

POPULAR_CTE = (
    "popular AS (SELECT DISTINCT "
    + UNICODE_LOWER_SQL.format(c="regexp_replace(tag, '\\r$', '')")
    + " AS tag FROM popular_tags)"
)

HSCORE_CTE = """tag_counts AS (
  SELECT u, t AS tag, count(*) AS n FROM (
    SELECT user_id_str AS u, lower(replace(unnest(hashtags), '\u0130', 'i\u0307')) AS t FROM clean
  ) WHERE t NOT IN (SELECT tag FROM popular) GROUP BY u, t
),
shared AS (
  SELECT p.uid, p.cid, sum(a.n + b.n) AS m
  FROM merged p JOIN tag_counts a ON a.u = p.uid JOIN tag_counts b ON b.u = p.cid AND b.tag = a.tag
  GROUP BY p.uid, p.cid
),
hs AS (
  SELECT p.uid, p.cid,
    CASE WHEN bu.user_id_str IS NOT NULL AND bc.user_id_str IS NOT NULL
         THEN CAST(coalesce(s.m, 0) AS BIGINT) END AS m
  FROM merged p
  LEFT JOIN bags bu ON bu.user_id_str = p.uid
  LEFT JOIN bags bc ON bc.user_id_str = p.cid
  LEFT JOIN shared s ON s.uid = p.uid AND s.cid = p.cid
),
hscore AS (
  SELECT uid, cid, m, CASE WHEN m > 10 THEN 1 + ln(m - 9) ELSE 1.0 END AS hscore FROM hs
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (TAGGED_TWEETS_CTE, VALID_TWEETS_CTE, CLEAN_TWEETS_CTE)
_REPLY_EVENTS = EVENTS_CTE.format(name="reply_events", other="replier_id_str")
_RETWEET_EVENTS = EVENTS_CTE.format(name="retweet_events", other="org_auth_str")
_REPLY_SUMMARY = SUMMARY_CTE.format(name="reply_summary", events="reply_events")
_RETWEET_SUMMARY = SUMMARY_CTE.format(name="retweet_summary", events="retweet_events")
_MERGE = (*_BASE, _REPLY_EVENTS, _RETWEET_EVENTS, _REPLY_SUMMARY, _RETWEET_SUMMARY, MERGED_CTE)

FILTER_TAGGED_TWEETS_SQL = _with(TAGGED_TWEETS_CTE) + "SELECT * FROM tagged"

FILTER_TEXT_TWEETS_SQL = """SELECT * FROM raw_tweets
WHERE lang = 'en' AND id IS NOT NULL AND id_str IS NOT NULL
  AND struct_extract("user", 'id') IS NOT NULL AND struct_extract("user", 'id_str') IS NOT NULL
  AND text IS NOT NULL AND created_at IS NOT NULL"""

DEDUP_TWEETS_SQL = _with(TAGGED_TWEETS_CTE, VALID_TWEETS_CTE) + "SELECT * FROM valid"

FLATTEN_TWEETS_SQL = """SELECT id, id_str, lang, text, created_at,
  struct_extract("user", 'id') AS user_id, struct_extract("user", 'id_str') AS user_id_str,
  in_reply_to_user_id AS replier_user_id, in_reply_to_user_id_str AS replier_id_str,
  struct_extract(retweeted_status, 'id_str') AS retweet_id_str,
  struct_extract(struct_extract(retweeted_status, 'user'), 'id_str') AS org_auth_str,
  list_filter(list_transform(struct_extract(entities, 'hashtags'), lambda h: struct_extract(h, 'text')),
              lambda t: t IS NOT NULL) AS hashtags,
  array_to_string(list_filter(list_transform(struct_extract(entities, 'hashtags'),
                  lambda h: struct_extract(h, 'text')), lambda t: t IS NOT NULL), ',') AS tag_text
FROM raw_tweets"""

NORMALIZE_TIMES_SQL = (
    "SELECT id, created_at, ts, CAST(epoch(ts) AS BIGINT) AS epoch FROM (SELECT id, created_at, "
    + TWEET_TIME_SQL.format(c="created_at")
    + " AS ts FROM raw_tweets)"
)

BUILD_TWEETS_SQL = _with(*_BASE) + "SELECT * FROM clean"

SIGHTINGS_CTE = (
    """author AS (
  SELECT struct_extract("user", 'id_str') AS user_id_str,
    struct_extract("user", 'screen_name') AS screen_name,
    struct_extract("user", 'description') AS description,
    id_str AS tweet_id_str, """
    + TWEET_TIME_SQL.format(c="created_at")
    + """ AS ts
  FROM valid
),
retweeted AS (
  SELECT struct_extract(struct_extract(retweeted_status, 'user'), 'id_str') AS user_id_str,
    struct_extract(struct_extract(retweeted_status, 'user'), 'screen_name') AS screen_name,
    struct_extract(struct_extract(retweeted_status, 'user'), 'description') AS description,
    struct_extract(retweeted_status, 'id_str') AS tweet_id_str, """
    + TWEET_TIME_SQL.format(c="created_at")
    + """ AS ts
  FROM valid
  WHERE retweeted_status IS NOT NULL AND struct_extract(retweeted_status, 'user') IS NOT NULL
),
sightings AS (SELECT * FROM author UNION ALL SELECT * FROM retweeted)"""
)

AUTHOR_SIGHTINGS_SQL = _with(TAGGED_TWEETS_CTE, VALID_TWEETS_CTE, SIGHTINGS_CTE) + "SELECT * FROM author"
RETWEETED_SIGHTINGS_SQL = (
    _with(TAGGED_TWEETS_CTE, VALID_TWEETS_CTE, SIGHTINGS_CTE) + "SELECT * FROM retweeted"
)
USER_SIGHTINGS_SQL = _with(TAGGED_TWEETS_CTE, VALID_TWEETS_CTE, SIGHTINGS_CTE) + "SELECT * FROM sightings"

BUILD_USERS_SQL = (
    _with(TAGGED_TWEETS_CTE, VALID_TWEETS_CTE, SIGHTINGS_CTE)
    + """SELECT * FROM sightings
QUALIFY row_number() OVER (
  PARTITION BY user_id_str
  ORDER BY ts DESC NULLS LAST, TRY_CAST(tweet_id_str AS BIGINT) DESC NULLS LAST,
           screen_name DESC NULLS LAST, description DESC NULLS LAST, tweet_id_str DESC NULLS LAST) = 1"""
)

CANONICAL_REPLY_PAIRS_SQL = _with(*_BASE, _REPLY_EVENTS) + "SELECT * FROM reply_events"
CANONICAL_RETWEET_PAIRS_SQL = _with(*_BASE, _RETWEET_EVENTS) + "SELECT * FROM retweet_events"

REPLY_PAIR_COUNTS_SQL = (
    _with(*_BASE, _REPLY_EVENTS) + "SELECT uid, cid, count(*) AS count FROM reply_events GROUP BY uid, cid"
)
RETWEET_PAIR_COUNTS_SQL = (
    _with(*_BASE, _RETWEET_EVENTS)
    + "SELECT uid, cid, count(*) AS count FROM retweet_events GROUP BY uid, cid"
)

REPLY_PAIR_SUMMARY_SQL = _with(*_BASE, _REPLY_EVENTS, _REPLY_SUMMARY) + "SELECT * FROM reply_summary"
RETWEET_PAIR_SUMMARY_SQL = (
    _with(*_BASE, _RETWEET_EVENTS, _RETWEET_SUMMARY) + "SELECT * FROM retweet_summary"
)

PAIR_TEXT_HISTORY_SQL = (
    _with(*_MERGE)
    + """SELECT 'reply' AS kind, uid, cid, tw_list AS texts FROM reply_summary
UNION ALL SELECT 'retweet' AS kind, uid, cid, tw_list AS texts FROM retweet_summary"""
)

PAIR_HASHTAG_HISTORY_SQL = (
    _with(*_MERGE)
    + """SELECT 'reply' AS kind, uid, cid, ht_list AS tags FROM reply_summary
UNION ALL SELECT 'retweet' AS kind, uid, cid, ht_list AS tags FROM retweet_summary"""
)

LATEST_PAIR_TWEET_SQL = (
    _with(*_MERGE)
    + """SELECT 'reply' AS kind, uid, cid, tweet, ts_tw, tweet_id FROM reply_summary
UNION ALL SELECT 'retweet' AS kind, uid, cid, tweet, ts_tw, tweet_id FROM retweet_summary"""
)

MERGE_INTERACTIONS_SQL = (
    _with(*_MERGE)
    + "SELECT uid, cid, rp_count, rp_tw, rp_ts, rp_id, rt_count, rt_tw, rt_ts, rt_id FROM merged"
)

INTERACTION_SCORE_SQL = (
    _with(*_MERGE)
    + """SELECT uid, cid, coalesce(rp_count, 0) AS rp_count, coalesce(rt_count, 0) AS rt_count,
  ln(1 + 2 * coalesce(rp_count, 0) + coalesce(rt_count, 0)) AS intscore FROM merged"""
)

TOP_INTERACTING_PAIRS_SQL = (
    _with(*_MERGE)
    + """SELECT uid, cid, rp_count, rt_count, intscore,
  CAST(row_number() OVER (ORDER BY 2 * rp_count + rt_count DESC, uid ASC, cid ASC) AS INTEGER) AS rank
FROM (
  SELECT uid, cid, coalesce(rp_count, 0) AS rp_count, coalesce(rt_count, 0) AS rt_count,
    ln(1 + 2 * coalesce(rp_count, 0) + coalesce(rt_count, 0)) AS intscore FROM merged
)
QUALIFY rank <= 100"""
)

_PICK_BY_ID = """CASE WHEN rp_count IS NOT NULL AND rt_count IS NULL THEN 'reply'
       WHEN rt_count IS NOT NULL AND rp_count IS NULL THEN 'retweet'
       WHEN rp_id > rt_id THEN 'reply' ELSE 'retweet' END"""

_PICK_BY_TIME = """CASE WHEN rp_count IS NOT NULL AND rt_count IS NULL THEN 'reply'
       WHEN rt_count IS NOT NULL AND rp_count IS NULL THEN 'retweet'
       WHEN rp_ts > rt_ts OR (rp_ts IS NOT NULL AND rt_ts IS NULL) THEN 'reply'
       WHEN rt_ts > rp_ts OR (rt_ts IS NOT NULL AND rp_ts IS NULL) THEN 'retweet'
       WHEN rp_id > rt_id THEN 'reply' ELSE 'retweet' END"""

LATEST_CONTACT_BY_ID_SQL = (
    _with(*_MERGE)
    + f"""SELECT uid, cid, CASE WHEN picked = 'reply' THEN rp_tw ELSE rt_tw END AS abs_latest, picked
FROM (SELECT *, {_PICK_BY_ID} AS picked FROM merged)"""
)

LATEST_CONTACT_BY_TIME_SQL = (
    _with(*_MERGE)
    + f"""SELECT uid, cid, CASE WHEN picked = 'reply' THEN rp_tw ELSE rt_tw END AS abs_latest, picked
FROM (SELECT *, {_PICK_BY_TIME} AS picked FROM merged)"""
)

USER_HASHTAG_BAGS_SQL = _with(*_BASE, BAGS_CTE) + "SELECT * FROM bags"

ATTACH_HASHTAG_BAGS_SQL = (
    _with(*_MERGE, BAGS_CTE)
    + """SELECT p.uid, p.cid, coalesce(p.rp_count, 0) AS rp_count, coalesce(p.rt_count, 0) AS rt_count,
  bu.hash AS uid_hash, bc.hash AS cid_hash
FROM merged p LEFT JOIN bags bu ON bu.user_id_str = p.uid LEFT JOIN bags bc ON bc.user_id_str = p.cid"""
)

HASHTAG_SCORE_SQL = _with(*_MERGE, BAGS_CTE, POPULAR_CTE, HSCORE_CTE) + "SELECT * FROM hscore"

PAIR_FEATURES_CTE = (
    """features AS (
  SELECT p.uid, p.cid,
    ln(1 + 2 * coalesce(p.rp_count, 0) + coalesce(p.rt_count, 0)) AS intscore,
    bu.hash AS uid_hash, bc.hash AS cid_hash, p.rp_tw, p.rt_tw,
    CASE WHEN ("""
    + _PICK_BY_ID
    + """) = 'reply' THEN p.rp_tw ELSE p.rt_tw END AS abs_latest,
    p.rp_htlist, p.rt_htlist, p.rt_twlist, p.rp_twlist, h.hscore
  FROM merged p
  LEFT JOIN bags bu ON bu.user_id_str = p.uid
  LEFT JOIN bags bc ON bc.user_id_str = p.cid
  LEFT JOIN hscore h ON h.uid = p.uid AND h.cid = p.cid
)"""
)

_FEATURES = (*_MERGE, BAGS_CTE, POPULAR_CTE, HSCORE_CTE, PAIR_FEATURES_CTE)

BUILD_PAIR_FEATURES_SQL = _with(*_FEATURES) + "SELECT * FROM features"

SYMMETRIZE_PAIRS_SQL = (
    _with(*_FEATURES)
    + """SELECT uid AS "user", cid AS contact, intscore, hscore, abs_latest FROM features
UNION ALL SELECT cid AS "user", uid AS contact, intscore, hscore, abs_latest FROM features"""
)

CONTACT_INDEX_STRING_SQL = (
    _with(*_MERGE)
    + """, directed AS (
  SELECT uid AS u, cid AS c, coalesce(rp_count, 0) + coalesce(rt_count, 0) AS count, rp_tw, rt_tw FROM merged
  UNION ALL
  SELECT cid AS u, uid AS c, coalesce(rp_count, 0) + coalesce(rt_count, 0) AS count, rp_tw, rt_tw FROM merged
)
SELECT u AS uid, string_agg(CAST(json_merge_patch('{}', json_object('cid', c, 'count', count,
    'reply', rp_tw, 'retweet', rt_tw)) AS VARCHAR), ',' ORDER BY c) AS data
FROM directed GROUP BY u"""
)

CONTACT_ARRAYS_SQL = (
    _with(*_MERGE)
    + """, directed AS (
  SELECT uid AS u, cid AS c, CAST(coalesce(rp_count, 0) + coalesce(rt_count, 0) AS BIGINT) AS count, rp_tw, rt_tw
  FROM merged
  UNION ALL
  SELECT cid AS u, uid AS c, CAST(coalesce(rp_count, 0) + coalesce(rt_count, 0) AS BIGINT) AS count, rp_tw, rt_tw
  FROM merged
)
SELECT u AS uid, list(c ORDER BY c, rp_tw, rt_tw, count) AS cids,
  list(rp_tw ORDER BY c, rp_tw, rt_tw, count) AS replies,
  list(rt_tw ORDER BY c, rp_tw, rt_tw, count) AS retweets,
  list(count ORDER BY c, rp_tw, rt_tw, count) AS counts
FROM directed GROUP BY u"""
)

USER_CONTACT_DEGREE_SQL = (
    _with(*_BASE, _REPLY_EVENTS, _RETWEET_EVENTS)
    + """, pair_counts AS (
  SELECT uid, cid, sum(rp) AS rp, sum(rt) AS rt FROM (
    SELECT uid, cid, 1 AS rp, 0 AS rt FROM reply_events
    UNION ALL SELECT uid, cid, 0 AS rp, 1 AS rt FROM retweet_events
  ) GROUP BY uid, cid
),
ends AS (
  SELECT uid AS u, rp, rt FROM pair_counts
  UNION ALL SELECT cid AS u, rp, rt FROM pair_counts WHERE cid <> uid
)
SELECT u AS uid, count(*) AS contacts, sum(rp) AS reply_events, sum(rt) AS retweet_events
FROM ends GROUP BY u"""
)

DAILY_HASHTAG_COUNTS_SQL = (
    _with(*_BASE)
    + """, tweet_tags AS (
  SELECT DISTINCT id, user_id_str, CAST(created_at AS DATE) AS day, """
    + UNICODE_LOWER_SQL.format(c="t")
    + """ AS tag
  FROM (SELECT id, user_id_str, created_at, unnest(hashtags) AS t FROM clean)
)
SELECT day, tag, count(*) AS tweets, count(DISTINCT user_id_str) AS users
FROM tweet_tags GROUP BY day, tag"""
)

GRAPH_SQL = {
    "filter_tagged_tweets": FILTER_TAGGED_TWEETS_SQL,
    "filter_text_tweets": FILTER_TEXT_TWEETS_SQL,
    "dedup_tweets": DEDUP_TWEETS_SQL,
    "flatten_tweets": FLATTEN_TWEETS_SQL,
    "normalize_times": NORMALIZE_TIMES_SQL,
    "build_tweets": BUILD_TWEETS_SQL,
    "author_sightings": AUTHOR_SIGHTINGS_SQL,
    "retweeted_sightings": RETWEETED_SIGHTINGS_SQL,
    "user_sightings": USER_SIGHTINGS_SQL,
    "build_users": BUILD_USERS_SQL,
    "canonical_reply_pairs": CANONICAL_REPLY_PAIRS_SQL,
    "canonical_retweet_pairs": CANONICAL_RETWEET_PAIRS_SQL,
    "reply_pair_counts": REPLY_PAIR_COUNTS_SQL,
    "retweet_pair_counts": RETWEET_PAIR_COUNTS_SQL,
    "reply_pair_summary": REPLY_PAIR_SUMMARY_SQL,
    "retweet_pair_summary": RETWEET_PAIR_SUMMARY_SQL,
    "pair_text_history": PAIR_TEXT_HISTORY_SQL,
    "pair_hashtag_history": PAIR_HASHTAG_HISTORY_SQL,
    "latest_pair_tweet": LATEST_PAIR_TWEET_SQL,
    "merge_interactions": MERGE_INTERACTIONS_SQL,
    "interaction_score": INTERACTION_SCORE_SQL,
    "top_interacting_pairs": TOP_INTERACTING_PAIRS_SQL,
    "latest_contact_by_id": LATEST_CONTACT_BY_ID_SQL,
    "latest_contact_by_time": LATEST_CONTACT_BY_TIME_SQL,
    "user_hashtag_bags": USER_HASHTAG_BAGS_SQL,
    "attach_hashtag_bags": ATTACH_HASHTAG_BAGS_SQL,
    "hashtag_score": HASHTAG_SCORE_SQL,
    "build_pair_features": BUILD_PAIR_FEATURES_SQL,
    "symmetrize_pairs": SYMMETRIZE_PAIRS_SQL,
    "contact_index_string": CONTACT_INDEX_STRING_SQL,
    "contact_arrays": CONTACT_ARRAYS_SQL,
    "user_contact_degree": USER_CONTACT_DEGREE_SQL,
    "daily_hashtag_counts": DAILY_HASHTAG_COUNTS_SQL,
}
