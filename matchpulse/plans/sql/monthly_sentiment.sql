-- Monthly mean sentiment of each club's posts and shares of positive and negative posts.
WITH posts AS ({posts}), s AS ({sentiment}),
j AS (SELECT p.club, date_trunc('month', p.posting_time)::DATE AS month, s.sentiment
      FROM posts p JOIN s USING (tweet))
SELECT club, month, count(*) AS posts, avg(sentiment) AS mean_sentiment,
       avg(CASE WHEN sentiment >= 0.05 THEN 1.0 ELSE 0.0 END) AS positive,
       avg(CASE WHEN sentiment <= -0.05 THEN 1.0 ELSE 0.0 END) AS negative
FROM j GROUP BY ALL
