-- For each transfer, the new club's posts that name the player, and the earliest of them.
WITH posts AS ({posts}),
t AS ({transfers}),
n AS (SELECT *, lead(first_new) OVER (PARTITION BY ID ORDER BY first_new) AS until,
             CASE WHEN name <> '0' THEN lower(CASE WHEN contains(name, '. ') THEN name[strpos(name, '. ') + 2:] ELSE name END) END AS surname FROM t),
p AS (SELECT club, posting_time, tweet, coalesce(retweet, 0) + coalesce(likes, 0) + coalesce(replies, 0) AS reactions,
             (posting_time AT TIME ZONE 'UTC')::DATE AS day,
             list_transform(regexp_split_to_array(lower(tweet), '\s+'),
                            lambda w: regexp_replace(w, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g')) AS words FROM posts),
j AS (SELECT n.ID, n.first_new, n.to_club, p.*, coalesce(list_contains(words, surname), false) AS named
      FROM n LEFT JOIN p ON p.club = n.to_club AND p.day >= n.last_old AND (n.until IS NULL OR p.day < n.until)),
g AS (SELECT ID, first_new, to_club, count(*) FILTER (named) AS posts,
             min((posting_time, tweet, reactions)) FILTER (named) AS first, median(reactions) AS usual_reactions FROM j GROUP BY ALL)
SELECT ID, first_new, to_club, posts, first[1] AS announced_at, first[2] AS tweet, first[3] AS reactions,
       ((first[1] AT TIME ZONE 'UTC')::DATE - first_new)::INTEGER AS lag_days, usual_reactions FROM g
