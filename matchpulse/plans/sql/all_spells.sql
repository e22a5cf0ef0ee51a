-- Every statistics entry of every player on the usable pages of a fetch date; a player on several pages
-- of one date takes the entries of the page with the lowest league, then page.
WITH j AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM player_pages
),
k AS (SELECT *, CASE WHEN is_object THEN payload END AS body FROM j),
u AS (SELECT league, season, page, CAST(fetched_at AS DATE) AS run_date, fetch_id, fetched_at, body FROM k
      WHERE http_status = 200 AND is_object AND json_extract(body, '$.errors')::VARCHAR IN ('[]', '{}')),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, season, page, run_date
                                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u)
      WHERE rn = 1),
e AS (SELECT run_date, league, page, unnest(json_extract(body, '$.response[*]')) AS r FROM l),
p AS (SELECT run_date, league, page, TRY_CAST(json_extract_string(r, '$.player.id') AS BIGINT) AS player_id,
             json_extract(r, '$.statistics') AS st FROM e),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, player_id
                                                  ORDER BY TRY_CAST(league AS BIGINT), league, page) AS rn
                     FROM p WHERE player_id IS NOT NULL)
      WHERE rn = 1),
s AS (SELECT run_date, player_id, json_array_length(st) AS spells,
             unnest(range(coalesce(json_array_length(st), 0)::BIGINT)) AS spell_no, st FROM c),
x AS (SELECT *, json_extract(st, '$[' || spell_no || ']') AS entry FROM s)
SELECT run_date, player_id, spell_no::INTEGER AS spell_no,
       TRY_CAST(json_extract_string(entry, '$.team.id') AS BIGINT) AS team_id,
       json_extract_string(entry, '$.team.name') AS team_name,
       TRY_CAST(json_extract_string(entry, '$.league.id') AS BIGINT) AS league_id,
       TRY_CAST(json_extract_string(entry, '$.games.appearences') AS INTEGER) AS appearances,
       TRY_CAST(json_extract_string(entry, '$.games.minutes') AS INTEGER) AS minutes,
       TRY_CAST(json_extract_string(entry, '$.goals.total') AS INTEGER) AS goals,
       TRY_CAST(json_extract_string(entry, '$.goals.assists') AS INTEGER) AS assists,
       json_extract_string(entry, '$.games.rating') AS rating,
       spells::INTEGER AS spells
FROM x
