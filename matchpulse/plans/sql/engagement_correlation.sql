-- Pearson correlations across clubs between engagement and goals per match.
WITH v AS ({engagement_performance}),
f AS (SELECT * FROM v WHERE mean_reactions IS NOT NULL AND mean_sentiment IS NOT NULL AND goals_per_match IS NOT NULL)
SELECT count(*) AS clubs,
       CASE WHEN count(*) >= 3 AND stddev_pop(mean_reactions) > 0 AND stddev_pop(goals_per_match) > 0
            THEN greatest(-1.0, least(1.0, corr(mean_reactions, goals_per_match))) END AS r_reactions_goals,
       CASE WHEN count(*) >= 3 AND stddev_pop(mean_sentiment) > 0 AND stddev_pop(goals_per_match) > 0
            THEN greatest(-1.0, least(1.0, corr(mean_sentiment, goals_per_match))) END AS r_sentiment_goals
FROM f
