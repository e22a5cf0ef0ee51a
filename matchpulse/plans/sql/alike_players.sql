-- The five players of the same position with the nearest statistics per 90 minutes.
WITH latest AS ({latest_players}),
p AS (SELECT ID, position, 90.0 / minutes AS r, buts, passe_de, tirs, dribbles_tentes, dribbles_reussis, duels, duels_gagnes
      FROM latest WHERE minutes >= 900 AND position <> '0'),
f AS (SELECT ID, position, unnest([buts, passe_de, tirs, dribbles_tentes, dribbles_reussis, duels, duels_gagnes]) * r AS x,
             unnest([1, 2, 3, 4, 5, 6, 7]) AS i FROM p),
s AS (SELECT i, stddev_pop(x) AS sd FROM f GROUP BY i HAVING min(x) < max(x)),
z AS (SELECT ID, position, i, x / sd AS x FROM f JOIN s USING (i)),
d AS (SELECT a.ID, b.ID AS similar_ID, sqrt(sum((a.x - b.x) * (a.x - b.x))) AS distance
      FROM z a JOIN z b ON a.position = b.position AND a.i = b.i AND a.ID <> b.ID GROUP BY a.ID, b.ID),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY distance, similar_ID) AS rank FROM d)
SELECT ID, rank::INTEGER AS rank, similar_ID, distance FROM r WHERE rank <= 5
