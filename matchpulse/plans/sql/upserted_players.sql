-- One current row per player from the stored snapshots, latest run date winning.
WITH src AS (
    SELECT ID, coalesce(name, '0') AS name, coalesce(club, '0') AS club, coalesce(position, '0') AS position,
           coalesce(taille, '0') AS taille, coalesce(matchs, 0) AS matchs, coalesce(minutes, 0) AS minutes,
           coalesce(note_moy, '0') AS note_moy, coalesce(buts, 0) AS buts, coalesce(passe_de, 0) AS passe_de,
           coalesce(tirs, 0) AS tirs, coalesce(dribbles_tentes, 0) AS dribbles_tentes,
           coalesce(dribbles_reussis, 0) AS dribbles_reussis, coalesce(duels, 0) AS duels,
           coalesce(duels_gagnes, 0) AS duels_gagnes, run_date
    FROM player_snapshots
),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY run_date DESC, matchs DESC, minutes DESC, club, name,
                                   position, taille, note_moy, buts, passe_de, tirs, dribbles_tentes,
                                   dribbles_reussis, duels, duels_gagnes) AS rn
      FROM src)
SELECT ID, name, club, position, taille, matchs, minutes, note_moy, buts, passe_de, run_date FROM r WHERE rn = 1
