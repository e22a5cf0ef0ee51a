-- Likes at the first and last sighting time of posts seen at two or more times, and growth per hour.
WITH p AS ({post_rows}),
t AS (SELECT club, posting_time, tweet, request_time, max(likes) AS likes FROM p GROUP BY ALL),
g AS (SELECT club, posting_time, tweet, min(request_time) AS first_seen, max(request_time) AS last_seen,
             count(*) AS n, (list(likes ORDER BY request_time))[1] AS likes_first,
             (list(likes ORDER BY request_time DESC))[1] AS likes_last
      FROM t GROUP BY ALL)
SELECT club, posting_time, tweet, first_seen, last_seen, likes_first, likes_last,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 3600e6 AS hours,
       (likes_last - likes_first) / ((epoch_us(last_seen) - epoch_us(first_seen)) / 3600e6) AS likes_per_hour
FROM g WHERE n >= 2
