-- Share of club spells still going after each number of days.
WITH h AS ({club_spells}),
l AS (SELECT ID, max(run_date) AS last FROM player_snapshots GROUP BY ID),
s AS (SELECT club, datediff('day', valid_from, coalesce(valid_to, last)) AS days, valid_to IS NOT NULL AS e FROM h JOIN l USING (ID)),
b AS (SELECT club, days, e FROM s UNION ALL SELECT NULL, days, e FROM s),
c AS (SELECT club, days, count(*) AS n, count(*) FILTER (e) AS ended FROM b GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY club ORDER BY days DESC) AS at_risk FROM c)
SELECT club, days::INTEGER AS days, at_risk::BIGINT AS at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY club ORDER BY days) AS staying
FROM r WHERE ended > 0
