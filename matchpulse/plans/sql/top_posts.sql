-- The five posts of each club with the most reactions at their latest sighting.
WITH posts AS ({posts}),
r AS (SELECT club, posting_time, tweet,
             coalesce(retweet, 0) + coalesce(likes, 0) + coalesce(replies, 0) AS reactions FROM posts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY club ORDER BY reactions DESC, posting_time DESC, tweet) AS rank
           FROM r)
SELECT club, rank::INTEGER AS rank, posting_time, tweet, reactions FROM ranked WHERE rank <= 5
