-- One row per distinct raw tweet row.
SELECT DISTINCT * FROM tweet_snapshots
