-- Per club and week from Monday: posts and followers next to the squad's form and transfers.
WITH posts AS ({posts}),
s AS ({sentiment}),
p AS (SELECT club, date_trunc('week', posting_time AT TIME ZONE 'UTC')::DATE AS week, posting_time, p.tweet, sentiment,
             coalesce(retweet, 0) + coalesce(likes, 0) + coalesce(replies, 0) AS reactions
      FROM posts p JOIN s ON s.tweet = p.tweet),
post_weeks AS (SELECT club, week, count(*) AS posts, sum(reactions) AS reactions, avg(sentiment) AS mean_sentiment,
                      first(tweet ORDER BY reactions DESC, posting_time DESC, tweet) AS top_tweet
               FROM p GROUP BY ALL),
g AS ({follower_growth}),
follower_weeks AS (SELECT club, date_trunc('week', run_date)::DATE AS week, arg_max(followers, run_date) AS followers FROM g GROUP BY ALL),
f AS ({form_delta}),
form_weeks AS (SELECT club, date_trunc('week', run_date)::DATE AS week, sum(d_buts) AS goals, sum(d_passe_de) AS assists FROM f GROUP BY ALL),
t AS ({transfers}),
moves AS (SELECT to_club AS club, date_trunc('week', first_new)::DATE AS week, 1 AS arrived FROM t
          UNION ALL SELECT from_club, date_trunc('week', first_new)::DATE, 0 FROM t),
move_weeks AS (SELECT club, week, sum(arrived) AS arrivals, sum(1 - arrived) AS departures FROM moves GROUP BY ALL)
SELECT club, week, coalesce(posts, 0)::BIGINT AS posts, coalesce(reactions, 0)::BIGINT AS reactions, mean_sentiment, top_tweet,
       followers, coalesce(goals, 0)::BIGINT AS goals, coalesce(assists, 0)::BIGINT AS assists,
       coalesce(arrivals, 0)::BIGINT AS arrivals, coalesce(departures, 0)::BIGINT AS departures
FROM post_weeks FULL JOIN follower_weeks USING (club, week) FULL JOIN form_weeks USING (club, week)
     FULL JOIN move_weeks USING (club, week)
