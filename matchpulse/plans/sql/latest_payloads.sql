-- Per league, season and page, the latest fetch whatever its status.
SELECT league, season, page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       max(fetched_at) AS fetched_at, arg_max(http_status, (fetched_at, fetch_id)) AS http_status,
       arg_max(payload, (fetched_at, fetch_id)) AS payload
FROM player_pages GROUP BY league, season, page
