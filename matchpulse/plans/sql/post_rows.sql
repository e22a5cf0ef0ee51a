-- Raw rows that belong to a post (text and a posting time with optional fraction), counts parsed.
WITH typed AS ({typed})
SELECT * FROM (
    SELECT club, tweet, request_time, run_date, followers, retweet, likes, replies, views,
           CASE WHEN regexp_matches(raw_posting_time,
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
                THEN TRY_CAST(raw_posting_time AS TIMESTAMPTZ) END AS posting_time
    FROM typed WHERE tweet IS NOT NULL AND club IS NOT NULL)
WHERE posting_time IS NOT NULL
