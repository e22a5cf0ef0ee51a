-- Per run date of the raw player rows: repeats, conflicting ids, missing and placeholder values.
WITH d AS (SELECT DISTINCT * FROM player_snapshots),
ids AS (SELECT run_date, ID, count(*) AS v FROM d GROUP BY ALL),
shape AS (SELECT run_date, sum(v) AS distinct_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_ids
          FROM ids GROUP BY ALL)
SELECT s.run_date, count(*) AS rows, count(*) - max(sh.distinct_rows) AS repeated,
       max(sh.conflicting_ids) AS conflicting_ids,
       count(*) FILTER (WHERE matchs IS NULL) AS null_matchs,
       count(*) FILTER (WHERE taille IS NULL) AS null_taille,
       count(*) FILTER (WHERE note_moy IS NULL) AS null_note_moy,
       count(*) FILTER (WHERE taille = '0') AS zero_taille,
       count(*) FILTER (WHERE note_moy = '0') AS zero_note_moy,
       count(*) FILTER (WHERE matchs = 0) AS zero_matchs
FROM player_snapshots s JOIN shape sh USING (run_date)
GROUP BY s.run_date
