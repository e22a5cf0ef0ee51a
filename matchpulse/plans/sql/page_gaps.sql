-- Requested pages without a usable fetch, per league, season and fetch date, with attempts and last status.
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
t AS (SELECT league, season, run_date, max(TRY_CAST(json_extract_string(body, '$.paging.total') AS INTEGER)) AS total
      FROM l GROUP BY ALL),
e AS (SELECT league, season, run_date, unnest(range(1, total + 1)) AS page FROM t WHERE total >= 1),
m AS (SELECT * FROM e WHERE NOT EXISTS (
          SELECT 1 FROM l WHERE l.league = e.league AND l.season = e.season AND l.run_date = e.run_date
                            AND l.page = e.page)),
a AS (SELECT league, season, page, CAST(fetched_at AS DATE) AS run_date, count(*) AS attempts,
             arg_max(http_status, (fetched_at, fetch_id)) AS last_status
      FROM player_pages GROUP BY ALL)
SELECT m.league, m.season, m.run_date, m.page::INTEGER AS page, coalesce(a.attempts, 0)::BIGINT AS attempts,
       a.last_status::INTEGER AS last_status
FROM m LEFT JOIN a USING (league, season, page, run_date)
