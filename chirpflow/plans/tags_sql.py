"""Reference SQL (DuckDB) for related and trending hashtags and for profile histories."""

from chirpflow.plans.graph_sql import TAGGED_TWEETS_CTE, TWEET_TIME_SQL, UNICODE_LOWER_SQL

USED_CTE = f"""WITH {TAGGED_TWEETS_CTE},
named AS (
  SELECT id, struct_extract("user", 'id_str') AS author, {TWEET_TIME_SQL.format(c="created_at")} AS time,
    struct_extract(unnest(struct_extract(entities, 'hashtags')), 'text') AS name
  FROM tagged
),
used AS (SELECT DISTINCT id, author, time, {UNICODE_LOWER_SQL.format(c="name")} AS tag FROM named WHERE name IS NOT NULL)
"""

RELATED_HASHTAGS_SQL = (
    USED_CTE
    + """, carried AS (SELECT DISTINCT id, tag FROM used),
sizes AS (SELECT tag, count(*) AS n FROM carried GROUP BY tag),
pairs AS (
  SELECT x.tag, y.tag AS related, count(*) AS together
  FROM carried x JOIN carried y USING (id) WHERE x.tag <> y.tag GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, together / (a.n + b.n - together) AS score
  FROM pairs p JOIN sizes a ON a.tag = p.tag JOIN sizes b ON b.tag = p.related
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY score DESC, together DESC, related) AS INTEGER) AS rank,
  related, together, score
FROM scored QUALIFY rank <= 5"""
)

TRENDING_HASHTAGS_SQL = (
    USED_CTE
    + """, starts AS (
  SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, time) + INTERVAL 6 HOUR * k AS start
  FROM used, range(-3, 5) AS r(k) WHERE time IS NOT NULL
),
counted AS (
  SELECT start, tag, count(DISTINCT author) FILTER (time >= start) AS authors,
    count(DISTINCT author) FILTER (time < start) AS before
  FROM starts JOIN used ON time >= start - INTERVAL 24 HOUR AND time < start + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT start AS window_start, CAST(row_number() OVER (PARTITION BY start ORDER BY authors - before DESC, tag) AS INTEGER) AS rank,
  tag, authors, before, authors - before AS rise
FROM counted WHERE authors > before QUALIFY rank <= 10"""
)

USER_PROFILE_HISTORY_SQL = f"""WITH {TAGGED_TWEETS_CTE},
sightings AS (
  SELECT "user".id_str AS u, "user".screen_name AS s, "user".description AS d, id_str AS t,
    {TWEET_TIME_SQL.format(c="created_at")} AS ts
  FROM tagged
  UNION ALL
  SELECT retweeted_status."user".id_str, retweeted_status."user".screen_name, retweeted_status."user".description,
    retweeted_status.id_str, {TWEET_TIME_SQL.format(c="created_at")}
  FROM tagged
),
best AS (
  SELECT * FROM sightings WHERE u IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY u, ts ORDER BY try_cast(t AS BIGINT) DESC NULLS LAST, s DESC NULLS LAST, d DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, lag(ts) OVER w IS NULL OR lag(s) OVER w IS DISTINCT FROM s OR lag(d) OVER w IS DISTINCT FROM d AS new
  FROM best WINDOW w AS (PARTITION BY u ORDER BY ts)
)
SELECT u AS user_id_str, s AS screen_name, d AS description, ts AS valid_from,
  lead(ts) OVER (PARTITION BY u ORDER BY ts) AS valid_to
FROM compared WHERE new"""

TAGS_SQL = {
    "related_hashtags": RELATED_HASHTAGS_SQL,
    "trending_hashtags": TRENDING_HASHTAGS_SQL,
    "user_profile_history": USER_PROFILE_HISTORY_SQL,
}
