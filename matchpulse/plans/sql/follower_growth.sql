-- Each club's greatest parsed follower count per run date and the change since its previous run date.
WITH typed AS ({typed}),
d AS (SELECT club, run_date, max(followers) AS followers FROM typed WHERE followers IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(run_date) OVER w AS prev_run_date, lag(followers) OVER w AS prev_followers
      FROM d WINDOW w AS (PARTITION BY club ORDER BY run_date))
SELECT club, run_date, followers, prev_run_date, prev_followers, followers - prev_followers AS change,
       (followers - prev_followers)::DOUBLE / NULLIF(prev_followers, 0) AS pct_change
FROM l
