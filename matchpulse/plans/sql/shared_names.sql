-- Player names carried by more than one player id, over snapshots and every payload that parses.
WITH j AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM player_pages
),
e AS (SELECT unnest(json_extract(CASE WHEN is_object THEN payload END, '$.response[*]')) AS r FROM j WHERE is_object),
n AS (SELECT json_extract_string(r, '$.player.name') AS name,
             TRY_CAST(json_extract_string(r, '$.player.id') AS BIGINT) AS ID,
             json_extract_string(r, '$.statistics[0].team.name') AS club FROM e
      UNION ALL SELECT name, ID, club FROM player_snapshots)
SELECT name, count(DISTINCT ID) AS ids, count(DISTINCT club) AS clubs
FROM n WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT ID) >= 2
