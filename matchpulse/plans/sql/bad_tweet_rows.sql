-- Raw tweet rows that cannot be typed, with the first failing reason.
WITH typed AS ({typed}),
reasoned AS (
    SELECT *, CASE
        WHEN tweet IS NULL OR regexp_matches(tweet, '^\s*$') THEN 'no_text'
        WHEN posting_time IS NULL THEN 'bad_posting_time'
        WHEN retweet IS NULL OR likes IS NULL OR replies IS NULL THEN 'bad_reaction_count'
        WHEN followers IS NULL THEN 'bad_followers' END AS reason
    FROM typed
)
SELECT club, raw_followers AS followers, request_time, raw_posting_time AS posting_time, tweet,
       raw_retweet AS retweet, raw_likes AS likes, raw_replies AS replies, raw_views AS views, run_date, reason
FROM reasoned WHERE reason IS NOT NULL
