-- Each player's maximal runs of consecutive player-days at one club, with validity dates.
WITH d AS ({player_days}),
s AS (SELECT ID, run_date, club,
             CASE WHEN lag(club) OVER w IS NOT DISTINCT FROM club THEN 0 ELSE 1 END AS n
      FROM d WINDOW w AS (PARTITION BY ID ORDER BY run_date)),
g AS (SELECT *, sum(n) OVER (PARTITION BY ID ORDER BY run_date ROWS UNBOUNDED PRECEDING) AS spell FROM s),
sp AS (SELECT ID, spell, arg_min(club, run_date) AS club, min(run_date) AS valid_from, count(*) AS days
       FROM g GROUP BY ID, spell)
SELECT ID, club, valid_from, lead(valid_from) OVER (PARTITION BY ID ORDER BY spell) AS valid_to,
       lead(valid_from) OVER (PARTITION BY ID ORDER BY spell) IS NULL AS is_current, days
FROM sp
