-- One preferred row per player and run date, nulls read as 0.
SELECT * FROM (
    SELECT ID, run_date, coalesce(club, '0') AS club, coalesce(name, '0') AS name,
           coalesce(matchs, 0) AS matchs, coalesce(minutes, 0) AS minutes, coalesce(buts, 0) AS buts,
           coalesce(passe_de, 0) AS passe_de,
           row_number() OVER (PARTITION BY ID, run_date
                              ORDER BY coalesce(matchs, 0) DESC, coalesce(minutes, 0) DESC, coalesce(club, '0')) AS rn
    FROM player_snapshots) WHERE rn = 1
