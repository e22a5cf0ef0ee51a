-- Per run date and raw tweet column: rows, nulls, values that fail to parse, distinct values.
WITH typed AS ({typed}),
u AS (
    SELECT run_date, 'followers' AS column_name, raw_followers AS value, followers IS NULL AS bad FROM typed
    UNION ALL SELECT run_date, 'posting_time', raw_posting_time, posting_time IS NULL FROM typed
    UNION ALL SELECT run_date, 'retweet', raw_retweet, retweet IS NULL FROM typed
    UNION ALL SELECT run_date, 'likes', raw_likes, likes IS NULL FROM typed
    UNION ALL SELECT run_date, 'replies', raw_replies, replies IS NULL FROM typed
    UNION ALL SELECT run_date, 'views', raw_views, views IS NULL FROM typed
    UNION ALL SELECT run_date, 'tweet', tweet, regexp_matches(coalesce(tweet, ''), '^\s*$') FROM typed
)
SELECT run_date, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND bad) AS unparsed, count(DISTINCT value) AS distinct_values
FROM u GROUP BY ALL
