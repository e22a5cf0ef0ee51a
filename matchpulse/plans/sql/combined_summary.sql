-- Per club and run date of the combined table, each side aggregated on its own.
WITH t AS ({tweets}), p AS ({players}),
ta AS (SELECT club, run_date, count(*) AS tweet_rows, avg(fidelity) AS mean_fidelity FROM t GROUP BY ALL),
pa AS (SELECT club, run_date, count(*) AS player_rows, sum(buts) AS goals,
              avg(CASE WHEN note_moy > 0 THEN note_moy::DOUBLE END) AS mean_rating FROM p GROUP BY ALL)
SELECT club, run_date, tweet_rows, player_rows, tweet_rows * player_rows AS pairs, mean_fidelity, goals, mean_rating
FROM ta JOIN pa USING (club, run_date)
