-- One current row per player from stored snapshots and fetched pages, latest run date winning.
WITH pages AS ({raw_players}),
src AS (
    SELECT ID, name, club, position, taille, matchs, minutes, note_moy, buts, passe_de, tirs, dribbles_tentes,
           dribbles_reussis, duels, duels_gagnes, run_date, 'pages' AS source FROM pages
    UNION ALL
    SELECT ID, coalesce(name, '0'), coalesce(club, '0'), coalesce(position, '0'), coalesce(taille, '0'),
           coalesce(matchs, 0), coalesce(minutes, 0), coalesce(note_moy, '0'), coalesce(buts, 0),
           coalesce(passe_de, 0), coalesce(tirs, 0), coalesce(dribbles_tentes, 0), coalesce(dribbles_reussis, 0),
           coalesce(duels, 0), coalesce(duels_gagnes, 0), run_date, 'snapshots' FROM player_snapshots
),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY run_date DESC, matchs DESC, minutes DESC, club,
                                   CASE WHEN source = 'pages' THEN 0 ELSE 1 END, name, position, taille, note_moy,
                                   buts, passe_de, tirs, dribbles_tentes, dribbles_reussis, duels,
                                   duels_gagnes) AS rn
      FROM src)
SELECT ID, name, club, position, taille, matchs, minutes, note_moy, buts, passe_de, tirs, dribbles_tentes,
       dribbles_reussis, duels, duels_gagnes, run_date, source
FROM r WHERE rn = 1
