-- Clubs ranked each run date by mean fidelity, overall and within their league.
WITH d AS ({club_engagement_daily}),
j AS (SELECT d.run_date, d.club, c.league_id, d.mean_fidelity
      FROM d LEFT JOIN clubs c ON c.club = d.club WHERE d.mean_fidelity IS NOT NULL)
SELECT run_date, club, league_id, mean_fidelity,
       dense_rank() OVER (PARTITION BY run_date ORDER BY mean_fidelity DESC)::INTEGER AS rank_overall,
       CASE WHEN league_id IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY run_date, league_id ORDER BY mean_fidelity DESC) END::INTEGER
           AS rank_in_league
FROM j
