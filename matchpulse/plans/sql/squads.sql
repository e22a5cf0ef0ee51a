-- Per club and position: players, mean height and rating above zero, goals and minutes.
WITH p AS ({latest_players}),
h AS (SELECT *, regexp_extract(taille, '^\s*(\S+)', 1) AS token FROM p),
v AS (SELECT *, CASE WHEN regexp_matches(token, '^[+-]?[0-9]+$') THEN TRY_CAST(token AS INTEGER) END AS height,
             TRY_CAST(trim(note_moy) AS FLOAT)::DOUBLE AS rating FROM h)
SELECT club, position, count(*) AS players, avg(CASE WHEN height > 0 THEN height END) AS mean_height,
       avg(CASE WHEN rating > 0 THEN rating END) AS mean_rating, sum(buts)::BIGINT AS goals,
       sum(minutes)::BIGINT AS minutes
FROM v GROUP BY ALL
