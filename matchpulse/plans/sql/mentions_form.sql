-- Posts naming a player in periods that follow goals or assists, and in other periods.
WITH posts AS ({posts}),
form AS ({form_delta}),
l AS (SELECT *, lead(run_date) OVER (PARTITION BY ID ORDER BY run_date) AS next_date FROM form),
periods AS (SELECT ID, club, run_date, next_date, d_buts + d_passe_de > 0 AS scored FROM l
            WHERE next_date IS NOT NULL AND d_buts IS NOT NULL AND d_passe_de IS NOT NULL),
names AS (SELECT DISTINCT ID, lower(CASE WHEN contains(name, '. ') THEN name[strpos(name, '. ') + 2:] ELSE name END) AS surname
          FROM player_snapshots WHERE name <> '0'),
words AS (SELECT club, posting_time, tweet, (posting_time AT TIME ZONE 'UTC')::DATE AS day,
                 lower(regexp_replace(unnest(regexp_split_to_array(tweet, '\s+')), '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g')) AS token
          FROM posts),
hits AS (SELECT DISTINCT p.ID, p.run_date, w.posting_time, w.tweet
         FROM periods p JOIN names n USING (ID) JOIN words w ON w.club = p.club AND w.token = n.surname
              AND w.day >= p.run_date AND w.day < p.next_date),
counted AS (SELECT p.ID, scored, next_date - p.run_date AS days,
                   (SELECT count(*) FROM hits h WHERE h.ID = p.ID AND h.run_date = p.run_date) AS mentions FROM periods p),
sums AS (SELECT ID, coalesce(sum(mentions) FILTER (scored), 0) AS scoring_mentions, coalesce(sum(days) FILTER (scored), 0) AS scoring_days,
                coalesce(sum(mentions) FILTER (NOT scored), 0) AS other_mentions, coalesce(sum(days) FILTER (NOT scored), 0) AS other_days
         FROM counted GROUP BY GROUPING SETS ((ID), ()))
SELECT ID, scoring_mentions::BIGINT AS scoring_mentions, scoring_days::BIGINT AS scoring_days,
       other_mentions::BIGINT AS other_mentions, other_days::BIGINT AS other_days,
       scoring_mentions::DOUBLE / nullif(scoring_days, 0) AS scoring_rate, other_mentions::DOUBLE / nullif(other_days, 0) AS other_rate
FROM sums
