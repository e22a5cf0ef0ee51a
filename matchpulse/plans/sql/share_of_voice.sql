-- Each listed club's share of its league's reactions per run date.
WITH d AS ({club_engagement_daily}),
j AS (SELECT d.run_date, c.league_id, d.club, d.reactions
      FROM d JOIN clubs c ON c.club = d.club WHERE c.league_id IS NOT NULL),
t AS (SELECT *, sum(reactions) OVER (PARTITION BY run_date, league_id) AS league_reactions FROM j)
SELECT run_date, league_id, club, reactions, league_reactions::BIGINT AS league_reactions,
       reactions::DOUBLE / NULLIF(league_reactions, 0) AS share
FROM t
