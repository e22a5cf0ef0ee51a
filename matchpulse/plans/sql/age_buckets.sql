-- Rows, mean likes and mean reactions per hour by elapsed-hours bucket.
WITH f AS ({tweets_distinct})
SELECT CASE WHEN elapsed_h < 1 THEN '0-1' WHEN elapsed_h < 3 THEN '1-3' WHEN elapsed_h < 6 THEN '3-6'
            WHEN elapsed_h < 12 THEN '6-12' WHEN elapsed_h < 24 THEN '12-24' WHEN elapsed_h < 72 THEN '24-72'
            ELSE '72+' END AS bucket,
       count(*) AS rows, avg(likes) AS mean_likes, avg(reaction_per_hour) AS mean_reaction_per_hour
FROM f WHERE elapsed_h IS NOT NULL AND elapsed_h >= 0 GROUP BY 1
