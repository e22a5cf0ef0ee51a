-- Per player rates from the current row; null for a zero divisor.
WITH p AS ({latest_players})
SELECT ID, club, dribbles_reussis::DOUBLE / NULLIF(dribbles_tentes, 0) AS dribble_success,
       duels_gagnes::DOUBLE / NULLIF(duels, 0) AS duel_win, buts::DOUBLE / NULLIF(tirs, 0) AS shot_conversion,
       minutes::DOUBLE / NULLIF(buts, 0) AS minutes_per_goal
FROM p
