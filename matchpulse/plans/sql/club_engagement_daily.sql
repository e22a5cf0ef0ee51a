-- Per club and run date over formatted tweets of distinct raw rows.
WITH f AS ({tweets_distinct})
SELECT club, run_date, count(*) AS rows,
       count(DISTINCT (posting_time, tweet)) FILTER (WHERE posting_time IS NOT NULL AND tweet IS NOT NULL) AS posts,
       max(followers) AS followers, coalesce(sum(retweet + likes + replies), 0) AS reactions,
       avg(fidelity) AS mean_fidelity, avg(sentiment) AS mean_sentiment,
       avg(reaction_per_hour) AS mean_reaction_per_hour
FROM f GROUP BY club, run_date
