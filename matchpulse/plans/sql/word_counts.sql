-- Posts using each token and total uses, over posts.
WITH posts AS ({posts}),
toks AS (
    SELECT list_filter(list_transform(regexp_split_to_array(tweet, '\s+'),
                       lambda w: lower(regexp_replace(w, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g'))),
                       lambda w: w <> '') AS t
    FROM posts
)
SELECT token, count(*) FILTER (WHERE first_use) AS posts, count(*) AS occurrences
FROM (SELECT unnest(t) AS token, unnest(list_transform(range(1, len(t) + 1), lambda i: list_position(t, t[i]) = i)) AS first_use
      FROM toks)
GROUP BY token
