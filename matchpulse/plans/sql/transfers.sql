-- Consecutive player-days whose clubs differ.
WITH d AS ({player_days}),
l AS (SELECT *, lag(club) OVER w AS prev_club, lag(run_date) OVER w AS prev_run_date
      FROM d WINDOW w AS (PARTITION BY ID ORDER BY run_date))
SELECT ID, run_date AS first_new, name, prev_club AS from_club, club AS to_club, prev_run_date AS last_old
FROM l WHERE prev_run_date IS NOT NULL AND club <> prev_club
