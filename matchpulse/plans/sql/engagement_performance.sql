-- Per club: post engagement and sentiment next to the squad's goals, goals per match and mean rating.
WITH posts AS ({posts}), s AS ({sentiment}),
e AS (SELECT p.club, count(*) AS posts,
             avg(coalesce(retweet, 0) + coalesce(likes, 0) + coalesce(replies, 0)) AS mean_reactions,
             avg(s.sentiment) AS mean_sentiment
      FROM posts p LEFT JOIN s USING (tweet) GROUP BY p.club),
snap AS (SELECT ID, coalesce(club, '0') AS club, coalesce(buts, 0) AS buts, coalesce(matchs, 0) AS matchs,
                coalesce(note_moy, '0') AS note_moy, run_date FROM player_snapshots),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY run_date DESC, matchs DESC, club, buts,
                                                 note_moy) AS rn FROM snap) WHERE rn = 1),
q AS (SELECT club, count(*) AS players, sum(buts)::BIGINT AS goals, sum(matchs) AS m,
             avg(CASE WHEN TRY_CAST(trim(note_moy) AS FLOAT) > 0 THEN TRY_CAST(trim(note_moy) AS FLOAT)::DOUBLE END)
                 AS mean_rating
      FROM l GROUP BY club)
SELECT e.club, posts, mean_reactions, mean_sentiment, players, goals, goals::DOUBLE / NULLIF(m, 0) AS goals_per_match,
       mean_rating
FROM e JOIN q USING (club)
