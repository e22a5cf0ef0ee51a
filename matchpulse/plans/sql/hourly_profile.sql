-- Posts and mean latest likes per club and UTC hour of posting.
WITH posts AS ({posts}),
h AS (SELECT club, hour(posting_time)::INTEGER AS hour, count(*) AS posts, avg(likes) AS mean_likes
      FROM posts GROUP BY ALL)
SELECT club, hour, posts, mean_likes, posts / sum(posts) OVER (PARTITION BY club) AS share FROM h
