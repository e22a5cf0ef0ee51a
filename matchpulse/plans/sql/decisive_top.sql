-- The twenty players with most goals plus assists per 90 minutes, among those with 900 minutes or more.
WITH p AS ({latest_players}),
c AS (SELECT ID, name, club, (buts + passe_de)::INTEGER AS decisive, minutes,
             (buts + passe_de) * 90.0 / minutes AS per90 FROM p WHERE minutes >= 900),
r AS (SELECT *, row_number() OVER (ORDER BY per90 DESC, decisive DESC, ID) AS rank FROM c)
SELECT rank::INTEGER AS rank, ID, name, club, decisive, minutes, per90 FROM r WHERE rank <= 20
