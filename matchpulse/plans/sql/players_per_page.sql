-- Per usable API page: its entries and those whose first team is on the club list.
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
e AS (SELECT run_date, league, season, page, coalesce(json_array_length(body, '$.response'), 0) AS entries,
             json_extract_string(body, '$.response[*].statistics[0].team.name') AS teams FROM l),
t AS (SELECT run_date, league, season, page, unnest(teams) AS team FROM e),
n AS (SELECT run_date, league, season, page, count(*) AS listed FROM t
      WHERE team IN (SELECT club FROM clubs) GROUP BY ALL)
SELECT e.run_date, e.league, e.season, e.page, e.entries::BIGINT AS entries, coalesce(n.listed, 0)::BIGINT AS listed
FROM e LEFT JOIN n USING (run_date, league, season, page)
