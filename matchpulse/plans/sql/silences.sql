-- Last captures of listed profiles before more than 24 hours without one.
WITH c AS (SELECT club_id, club, fetched_at AS t FROM clubs JOIN captures ON url = 'https://microblog.example/' || handle
           WHERE fetched_at IS NOT NULL GROUP BY ALL),
n AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY club_id ORDER BY t), (SELECT max(fetched_at) FROM captures)) AS following FROM c)
SELECT club_id, club, t AS silent_since FROM n WHERE following - t > INTERVAL 24 HOURS
UNION ALL
SELECT club_id, club, NULL FROM clubs WHERE club_id NOT IN (SELECT club_id FROM c)
