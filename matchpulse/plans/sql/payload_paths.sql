-- Paths and types of all values in payloads that are JSON objects.
WITH t AS (
    SELECT p.fetch_id, CAST(p.fetched_at AS DATE) AS d, j.*
    FROM (SELECT * FROM player_pages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) p,
         json_tree(p.payload) j
),
u AS (SELECT DISTINCT fetch_id, d, type,
             regexp_replace(regexp_replace(replace(substr(fullkey, 3), '"', ''), '\[[0-9]+\]', '[]', 'g'), '^\.', '') AS path
      FROM t WHERE fullkey <> '$')
SELECT path, CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
                  WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS type,
       min(d) AS first_date, max(d) AS last_date, count(DISTINCT fetch_id) AS payloads
FROM u GROUP BY 1, 2
