-- Posts by the words they use, with BM25 weights (k1 1.2, b 0.75).
WITH posts AS ({posts}),
d AS (
    SELECT club, posting_time, sha256(tweet) AS tweet_sha256,
           list_filter(list_transform(regexp_split_to_array(tweet, '\s+'),
                       lambda w: lower(regexp_replace(w, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g'))),
                       lambda w: w <> '') AS t
    FROM posts
),
n AS (SELECT count(*) AS total, avg(len(t)) AS mean_length FROM d WHERE len(t) > 0),
u AS (SELECT token, club, posting_time, tweet_sha256, length, count(*) AS uses
      FROM (SELECT club, posting_time, tweet_sha256, len(t) AS length, unnest(t) AS token FROM d) GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM u)
SELECT token, club, posting_time, tweet_sha256, uses,
       ln(1 + (total - df + 0.5) / (df + 0.5)) * uses / (uses + 1.2 * (0.25 + 0.75 * length / mean_length)) AS weight
FROM r, n
