-- Hashtags that more posts of a club use than in the week before.
WITH posts AS ({posts}),
g AS (SELECT club, date_trunc('week', posting_time AT TIME ZONE 'UTC')::DATE AS week,
             unnest(list_distinct(list_transform(list_filter(regexp_split_to_array(tweet, '\s+'), lambda w: w[1] = '#'),
                    lambda w: lower(regexp_replace(w, '[!-/:-@\[-`{-~]+$', '')[2:])))) AS tag
      FROM posts),
c AS (SELECT club, week, tag, count(*) AS posts FROM g WHERE tag <> '' GROUP BY ALL),
r AS (SELECT c.*, coalesce(b.posts, 0) AS prev_posts, c.posts - coalesce(b.posts, 0) AS rise
      FROM c LEFT JOIN c AS b ON b.club = c.club AND b.tag = c.tag AND b.week = c.week - 7)
SELECT *, row_number() OVER (PARTITION BY club, week ORDER BY rise DESC, posts DESC, tag)::INTEGER AS rank FROM r WHERE rise > 0
