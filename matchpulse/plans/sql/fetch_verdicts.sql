-- Every API fetch with the first failing check and its number of response entries.
WITH j AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM player_pages
),
k AS (SELECT *, CASE WHEN is_object THEN payload END AS body FROM j)
SELECT fetch_id,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_object THEN 'not_json'
            WHEN coalesce(json_extract(body, '$.errors')::VARCHAR, '') NOT IN ('[]', '{}') THEN 'api_error'
            WHEN json_extract_string(body, '$.parameters.league') IS DISTINCT FROM league
                 OR json_extract_string(body, '$.parameters.page') IS DISTINCT FROM page::VARCHAR
                 OR json_extract_string(body, '$.parameters.season') IS DISTINCT FROM season THEN 'wrong_request'
            WHEN coalesce(json_array_length(body, '$.response'), 0) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CASE WHEN is_object THEN coalesce(json_array_length(body, '$.response'), 0)::INTEGER END AS entries
FROM k
