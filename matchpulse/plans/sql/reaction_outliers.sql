-- Posts more than three population standard deviations above their club's mean reactions.
WITH posts AS ({posts}),
r AS (SELECT club, posting_time, tweet,
             coalesce(retweet, 0) + coalesce(likes, 0) + coalesce(replies, 0) AS reactions FROM posts),
s AS (SELECT club, count(*) AS n, avg(reactions) AS club_mean, stddev_pop(reactions) AS club_sd FROM r GROUP BY club)
SELECT r.club, posting_time, tweet, reactions, club_mean, club_sd, (reactions - club_mean) / club_sd AS z
FROM r JOIN s USING (club)
WHERE n >= 10 AND club_sd > 0 AND reactions > club_mean + 3 * club_sd
