-- Pairs of a tweet and a player whose clubs are one by the API's team id but spelt differently.
WITH t AS ({tweets}), p AS ({players}), s AS ({all_spells}),
names AS (SELECT team_name, min(club_id) AS club_id FROM s JOIN clubs ON club_id = team_id GROUP BY team_name)
SELECT t.club, t.request_time, t.posting_time, t.likes, t.sentiment, p.ID, p.name, p.buts, p.ratio_but, t.run_date, p.club AS api_club
FROM p JOIN names ON team_name = p.club JOIN clubs c USING (club_id) JOIN t ON t.club = c.club AND t.run_date = p.run_date
WHERE c.club <> p.club
