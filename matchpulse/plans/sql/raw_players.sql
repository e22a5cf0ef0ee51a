-- Raw player rows from the latest usable API page of each league, season, page and fetch date.
WITH j AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM player_pages
),
k AS (SELECT *, CASE WHEN is_object THEN payload END AS body FROM j),
u AS (SELECT league, season, page, CAST(fetched_at AS DATE) AS run_date, fetch_id, fetched_at, body FROM k
      WHERE http_status = 200 AND is_object AND json_extract(body, '$.errors')::VARCHAR IN ('[]', '{}')
        AND season = '2026'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, season, page, run_date
                                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u)
      WHERE rn = 1),
e AS (SELECT run_date, unnest(json_extract(body, '$.response[*]')) AS r FROM l),
f AS (SELECT run_date,
           TRY_CAST(json_extract_string(r, '$.player.id') AS BIGINT) AS ID,
           json_extract_string(r, '$.player.name') AS name,
           json_extract_string(r, '$.statistics[0].team.name') AS club,
           json_extract_string(r, '$.statistics[0].games.position') AS position,
           json_extract_string(r, '$.player.height') AS taille,
           TRY_CAST(json_extract_string(r, '$.statistics[0].games.appearences') AS INTEGER) AS matchs,
           TRY_CAST(json_extract_string(r, '$.statistics[0].games.lineups') AS INTEGER) AS titulaire,
           TRY_CAST(json_extract_string(r, '$.statistics[0].games.minutes') AS INTEGER) AS minutes,
           json_extract_string(r, '$.statistics[0].games.rating') AS note_moy,
           TRY_CAST(json_extract_string(r, '$.statistics[0].goals.total') AS INTEGER) AS buts,
           TRY_CAST(json_extract_string(r, '$.statistics[0].penalty.scored') AS INTEGER) AS penalty,
           TRY_CAST(json_extract_string(r, '$.statistics[0].goals.assists') AS INTEGER) AS passe_de,
           TRY_CAST(json_extract_string(r, '$.statistics[0].dribbles.attempts') AS INTEGER) AS dribbles_tentes,
           TRY_CAST(json_extract_string(r, '$.statistics[0].dribbles.success') AS INTEGER) AS dribbles_reussis,
           TRY_CAST(json_extract_string(r, '$.statistics[0].shots.total') AS INTEGER) AS tirs,
           TRY_CAST(json_extract_string(r, '$.statistics[0].passes.total') AS INTEGER) AS passes,
           TRY_CAST(json_extract_string(r, '$.statistics[0].passes.key') AS INTEGER) AS passes_cles,
           TRY_CAST(json_extract_string(r, '$.statistics[0].tackles.blocks') AS INTEGER) AS contres,
           TRY_CAST(json_extract_string(r, '$.statistics[0].tackles.interceptions') AS INTEGER) AS interceptions,
           TRY_CAST(json_extract_string(r, '$.statistics[0].tackles.total') AS INTEGER) AS tacles,
           TRY_CAST(json_extract_string(r, '$.statistics[0].duels.total') AS INTEGER) AS duels,
           TRY_CAST(json_extract_string(r, '$.statistics[0].duels.won') AS INTEGER) AS duels_gagnes
      FROM e),
z AS (SELECT ID, club, run_date,
       coalesce(name, '0') AS name,
       coalesce(position, '0') AS position,
       coalesce(taille, '0') AS taille,
       coalesce(matchs, 0) AS matchs,
       coalesce(titulaire, 0) AS titulaire,
       coalesce(minutes, 0) AS minutes,
       coalesce(note_moy, '0') AS note_moy,
       coalesce(buts, 0) AS buts,
       coalesce(penalty, 0) AS penalty,
       coalesce(passe_de, 0) AS passe_de,
       coalesce(dribbles_tentes, 0) AS dribbles_tentes,
       coalesce(dribbles_reussis, 0) AS dribbles_reussis,
       coalesce(tirs, 0) AS tirs,
       coalesce(passes, 0) AS passes,
       coalesce(passes_cles, 0) AS passes_cles,
       coalesce(contres, 0) AS contres,
       coalesce(interceptions, 0) AS interceptions,
       coalesce(tacles, 0) AS tacles,
       coalesce(duels, 0) AS duels,
       coalesce(duels_gagnes, 0) AS duels_gagnes
      FROM f WHERE club IN (SELECT club FROM clubs))
SELECT ID, name, club, position, taille, matchs, titulaire, minutes, note_moy, buts, penalty, passe_de,
       dribbles_tentes, dribbles_reussis, tirs, passes, passes_cles, contres, interceptions, tacles, duels,
       duels_gagnes,
       CASE WHEN matchs = 0 THEN 0.0 ELSE buts::DOUBLE / matchs END AS ratio_but,
       CASE WHEN matchs = 0 THEN 0.0 ELSE passe_de::DOUBLE / matchs END AS assist_ratio,
       (buts + passe_de)::INTEGER AS decisive,
       CASE WHEN matchs = 0 THEN 0.0 ELSE passes_cles::DOUBLE / matchs END AS ratio_passes_cles,
       CASE WHEN matchs = 0 THEN 0.0 ELSE interceptions::DOUBLE / matchs END AS ratio_interceptions,
       run_date
FROM z
