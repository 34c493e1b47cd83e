"""Reference SQL (DuckDB) for the queries on who reacts to whom."""

from chirpflow.plans.graph_sql import TAGGED_TWEETS_CTE, TWEET_TIME_SQL

REACTIONS_CTE = f"""WITH {TAGGED_TWEETS_CTE},
seen AS (
  SELECT id, struct_extract("user", 'id_str') AS author, in_reply_to_user_id_str AS replied,
    struct_extract(struct_extract(retweeted_status, 'user'), 'id_str') AS retweeted,
    struct_extract(retweeted_status, 'id_str') AS original, {TWEET_TIME_SQL.format(c="created_at")} AS time
  FROM tagged
),
reactions AS (
  SELECT 'reply' AS kind, id, author, replied AS target, time FROM seen WHERE replied IS NOT NULL
  UNION ALL SELECT 'retweet', id, author, retweeted, time FROM seen WHERE retweeted IS NOT NULL
),
links AS (
  SELECT DISTINCT author AS a, target AS b FROM reactions WHERE author <> target
  UNION SELECT target, author FROM reactions WHERE author <> target
)
"""

SUGGEST_CONTACTS_SQL = (
    REACTIONS_CTE
    + """, degrees AS (SELECT a, count(*) AS d FROM links GROUP BY a),
pairs AS (
  SELECT x.b AS uid, y.b AS suggested, count(*) AS shared, round(sum(1 / ln(d)), 6) AS score
  FROM links x JOIN links y USING (a) JOIN degrees USING (a)
  WHERE x.b <> y.b AND NOT EXISTS (FROM links z WHERE z.a = x.b AND z.b = y.b)
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT uid, suggested, shared, score,
  CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, suggested) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10"""
)

PAIR_CONVERSATIONS_SQL = (
    REACTIONS_CTE
    + """, events AS (
  SELECT kind, id, least(author, target) AS uid, greatest(author, target) AS cid, min(time) AS time
  FROM reactions WHERE time IS NOT NULL GROUP BY ALL
),
gaps AS (
  SELECT *, time - lag(time) OVER (PARTITION BY uid, cid ORDER BY time) < INTERVAL 30 MINUTE AS follows FROM events
),
talks AS (
  SELECT *, count_if(follows IS NOT TRUE) OVER (PARTITION BY uid, cid ORDER BY time) AS talk FROM gaps
)
SELECT uid, cid, min(time) AS started, max(time) AS ended, count_if(kind = 'reply') AS replies, count_if(kind = 'retweet') AS retweets
FROM talks GROUP BY uid, cid, talk"""
)

COORDINATED_RETWEETERS_SQL = (
    REACTIONS_CTE
    + """, shares AS (SELECT DISTINCT original, author, epoch(time) AS t FROM seen WHERE original IS NOT NULL AND time IS NOT NULL),
counts AS (SELECT author, count(DISTINCT original) AS n FROM shares GROUP BY author),
pairs AS (
  SELECT x.author AS uid, y.author AS cid, count(DISTINCT original) AS together
  FROM shares x JOIN shares y USING (original) WHERE x.author < y.author AND abs(x.t - y.t) <= 600 GROUP BY ALL
)
SELECT uid, cid, together, together / least(u.n, c.n) AS share
FROM pairs JOIN counts u ON u.author = uid JOIN counts c ON c.author = cid"""
)

NETWORK_SQL = {
}
