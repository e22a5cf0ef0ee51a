-- Formatted players: zero-fill, keep appearances, per-match ratios, typed height and rating.
WITH filled AS (
    SELECT ID, coalesce(name, '0') AS name, coalesce(club, '0') AS club, coalesce(position, '0') AS position,
           coalesce(taille, '0') AS taille, coalesce(matchs, 0) AS matchs, coalesce(titulaire, 0) AS titulaire,
           coalesce(minutes, 0) AS minutes, coalesce(note_moy, '0') AS note_moy, coalesce(buts, 0) AS buts,
           coalesce(penalty, 0) AS penalty, coalesce(passe_de, 0) AS passe_de,
           coalesce(dribbles_tentes, 0) AS dribbles_tentes, coalesce(dribbles_reussis, 0) AS dribbles_reussis,
           coalesce(tirs, 0) AS tirs, coalesce(passes, 0) AS passes, coalesce(passes_cles, 0) AS passes_cles,
           coalesce(contres, 0) AS contres, coalesce(interceptions, 0) AS interceptions,
           coalesce(tacles, 0) AS tacles, coalesce(duels, 0) AS duels, coalesce(duels_gagnes, 0) AS duels_gagnes,
           run_date, regexp_extract(coalesce(taille, '0'), '^\s*(\S+)', 1) AS height_token
    FROM player_snapshots
)
SELECT ID, name, club, position,
       CASE WHEN regexp_matches(height_token, '^[+-]?[0-9]+$') THEN TRY_CAST(height_token AS INTEGER) END AS taille,
       matchs, titulaire, minutes, TRY_CAST(trim(note_moy) AS FLOAT) AS note_moy, buts, penalty, passe_de,
       dribbles_tentes, dribbles_reussis, tirs, passes, passes_cles, contres, interceptions, tacles, duels,
       duels_gagnes,
       buts::DOUBLE / matchs AS ratio_but, passe_de::DOUBLE / matchs AS assist_ratio,
       (buts + passe_de)::INTEGER AS decisive,
       passes_cles::DOUBLE / matchs AS ratio_passes_cles, interceptions::DOUBLE / matchs AS ratio_interceptions,
       run_date
FROM filled
WHERE matchs <> 0
