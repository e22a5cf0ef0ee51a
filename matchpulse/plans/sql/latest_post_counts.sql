-- One row per post with the parsed counts of its latest sighting.
WITH typed AS ({typed}),
posts AS (
    SELECT club, tweet, request_time, run_date, followers, retweet, likes, replies, views,
           CASE WHEN regexp_matches(raw_posting_time,
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
                THEN TRY_CAST(raw_posting_time AS TIMESTAMPTZ) END AS posting_time
    FROM typed WHERE tweet IS NOT NULL AND club IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY club, posting_time, tweet
                              ORDER BY request_time DESC, likes DESC NULLS LAST, retweet DESC NULLS LAST,
                                       replies DESC NULLS LAST, views DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn,
           min(request_time) OVER p AS first_seen, max(request_time) OVER p AS last_seen
    FROM posts WHERE posting_time IS NOT NULL
    WINDOW p AS (PARTITION BY club, posting_time, tweet)
),
counted AS (
    SELECT club, posting_time, tweet, count(DISTINCT request_time) AS sightings,
           count(DISTINCT run_date) AS run_dates
    FROM posts WHERE posting_time IS NOT NULL GROUP BY ALL
)
SELECT r.club, r.posting_time, r.tweet, followers, retweet, likes, replies, views, first_seen, last_seen,
       sightings, run_dates
FROM ranked r JOIN counted c USING (club, posting_time, tweet)
WHERE rn = 1
