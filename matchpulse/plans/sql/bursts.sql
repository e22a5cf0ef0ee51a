-- Each club's posts grouped into bursts whose consecutive posts are at most an hour apart.
WITH posts AS ({posts}),
i AS (SELECT club, posting_time, count(*) AS n FROM posts GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(posting_time) OVER w IS NULL
                       OR epoch_us(posting_time) - epoch_us(lag(posting_time) OVER w) > 3600000000 THEN 1 ELSE 0 END AS s
      FROM i WINDOW w AS (PARTITION BY club ORDER BY posting_time)),
b AS (SELECT *, sum(s) OVER (PARTITION BY club ORDER BY posting_time ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT club, min(posting_time) AS burst_start, max(posting_time) AS burst_end, sum(n)::BIGINT AS posts
FROM b GROUP BY club, burst
