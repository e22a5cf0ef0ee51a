-- Weekly reactions per club, per league and overall.
WITH f AS ({tweets_distinct}),
r AS (SELECT (run_date - (isodow(run_date) - 1) * INTERVAL 1 DAY)::DATE AS week, f.club, c.league_id,
             retweet + likes + replies AS reactions
      FROM f LEFT JOIN clubs c ON c.club = f.club WHERE retweet + likes + replies IS NOT NULL)
SELECT 'club' AS level, week, league_id, club, count(*) AS rows, sum(reactions)::BIGINT AS reactions FROM r GROUP BY ALL
UNION ALL
SELECT 'league', week, league_id, NULL, count(*), sum(reactions)::BIGINT FROM r GROUP BY week, league_id
UNION ALL
SELECT 'all', week, NULL, NULL, count(*), sum(reactions)::BIGINT FROM r GROUP BY week
