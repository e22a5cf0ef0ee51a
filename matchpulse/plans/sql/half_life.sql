-- Hours after posting at which a post seen three or more times first showed half its highest likes.
WITH p AS ({post_rows}),
t AS (SELECT club, posting_time, tweet, request_time, max(likes) AS likes FROM p GROUP BY ALL),
s AS (SELECT club, posting_time, tweet, count(*) AS n, max(likes) AS max_likes FROM t GROUP BY ALL),
r AS (SELECT t.club, t.posting_time, t.tweet, s.max_likes, min(t.request_time) AS reached
      FROM t JOIN s USING (club, posting_time, tweet)
      WHERE s.n >= 3 AND s.max_likes > 0 AND t.likes * 2 >= s.max_likes GROUP BY ALL)
SELECT club, posting_time, tweet, max_likes, (epoch_us(reached) - epoch_us(posting_time)) / 3600e6 AS half_life_h
FROM r
