-- The three leading scorers of each club by their current row.
WITH p AS ({latest_players}),
r AS (SELECT club, ID, name, buts, passe_de,
             row_number() OVER (PARTITION BY club ORDER BY buts DESC, passe_de DESC, ID) AS rank FROM p)
SELECT club, rank::INTEGER AS rank, ID, name, buts, passe_de FROM r WHERE rank <= 3
