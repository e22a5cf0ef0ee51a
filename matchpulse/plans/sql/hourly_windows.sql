-- Hourly reaction totals per club by the time each card was read.
WITH typed AS ({typed})
SELECT club, time_bucket(INTERVAL 1 HOUR, request_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, request_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, coalesce(sum(retweet + likes + replies), 0)::BIGINT AS reactions,
       max(followers) AS max_followers
FROM typed GROUP BY ALL
