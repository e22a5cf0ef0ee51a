-- What each player added since their previous run date; null across a club change.
WITH d AS ({player_days}),
l AS (SELECT *, lag(club) OVER w AS prev_club, lag(run_date) OVER w AS prev_run_date,
             lag(matchs) OVER w AS pm, lag(minutes) OVER w AS pmin, lag(buts) OVER w AS pb, lag(passe_de) OVER w AS pp
      FROM d WINDOW w AS (PARTITION BY ID ORDER BY run_date))
SELECT ID, run_date, prev_run_date, club,
       CASE WHEN club = prev_club THEN matchs - pm END::INTEGER AS d_matchs,
       CASE WHEN club = prev_club THEN minutes - pmin END::INTEGER AS d_minutes,
       CASE WHEN club = prev_club THEN buts - pb END::INTEGER AS d_buts,
       CASE WHEN club = prev_club THEN passe_de - pp END::INTEGER AS d_passe_de
FROM l WHERE prev_run_date IS NOT NULL
