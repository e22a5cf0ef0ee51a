-- Raw tweet rows with display counts and posting time parsed (one row per input row).
WITH trimmed AS (
    SELECT *,
           regexp_replace(followers, '^\s+|\s+$', '', 'g') AS t_followers,
           regexp_replace(retweet, '^\s+|\s+$', '', 'g') AS t_retweet,
           regexp_replace(likes, '^\s+|\s+$', '', 'g') AS t_likes,
           regexp_replace(replies, '^\s+|\s+$', '', 'g') AS t_replies,
           regexp_replace(views, '^\s+|\s+$', '', 'g') AS t_views
    FROM tweet_snapshots
)
SELECT club, followers AS raw_followers, retweet AS raw_retweet, likes AS raw_likes, replies AS raw_replies,
       views AS raw_views, posting_time AS raw_posting_time, tweet, request_time, run_date,
       CASE WHEN contains(t_followers, 'K') THEN TRY_CAST(trunc(TRY_CAST(replace(t_followers, 'K', '') AS DOUBLE) * 1000) AS BIGINT)
            WHEN contains(t_followers, 'M') THEN TRY_CAST(trunc(TRY_CAST(replace(t_followers, 'M', '') AS DOUBLE) * 1000000) AS BIGINT)
            WHEN contains(t_followers, ',') THEN CASE WHEN regexp_matches(replace(t_followers, ',', ''), '^[+-]?[0-9]+$')
                                             THEN TRY_CAST(replace(t_followers, ',', '') AS BIGINT) END
            WHEN contains(t_followers, 'Views') THEN TRY_CAST(regexp_extract(t_followers, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(t_followers, '^[+-]?[0-9]+$') THEN TRY_CAST(t_followers AS BIGINT) END AS followers,
       CASE WHEN contains(t_retweet, 'K') THEN TRY_CAST(trunc(TRY_CAST(replace(t_retweet, 'K', '') AS DOUBLE) * 1000) AS BIGINT)
            WHEN contains(t_retweet, 'M') THEN TRY_CAST(trunc(TRY_CAST(replace(t_retweet, 'M', '') AS DOUBLE) * 1000000) AS BIGINT)
            WHEN contains(t_retweet, ',') THEN CASE WHEN regexp_matches(replace(t_retweet, ',', ''), '^[+-]?[0-9]+$')
                                             THEN TRY_CAST(replace(t_retweet, ',', '') AS BIGINT) END
            WHEN contains(t_retweet, 'Views') THEN TRY_CAST(regexp_extract(t_retweet, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(t_retweet, '^[+-]?[0-9]+$') THEN TRY_CAST(t_retweet AS BIGINT) END AS retweet,
       CASE WHEN contains(t_likes, 'K') THEN TRY_CAST(trunc(TRY_CAST(replace(t_likes, 'K', '') AS DOUBLE) * 1000) AS BIGINT)
            WHEN contains(t_likes, 'M') THEN TRY_CAST(trunc(TRY_CAST(replace(t_likes, 'M', '') AS DOUBLE) * 1000000) AS BIGINT)
            WHEN contains(t_likes, ',') THEN CASE WHEN regexp_matches(replace(t_likes, ',', ''), '^[+-]?[0-9]+$')
                                             THEN TRY_CAST(replace(t_likes, ',', '') AS BIGINT) END
            WHEN contains(t_likes, 'Views') THEN TRY_CAST(regexp_extract(t_likes, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(t_likes, '^[+-]?[0-9]+$') THEN TRY_CAST(t_likes AS BIGINT) END AS likes,
       CASE WHEN contains(t_replies, 'K') THEN TRY_CAST(trunc(TRY_CAST(replace(t_replies, 'K', '') AS DOUBLE) * 1000) AS BIGINT)
            WHEN contains(t_replies, 'M') THEN TRY_CAST(trunc(TRY_CAST(replace(t_replies, 'M', '') AS DOUBLE) * 1000000) AS BIGINT)
            WHEN contains(t_replies, ',') THEN CASE WHEN regexp_matches(replace(t_replies, ',', ''), '^[+-]?[0-9]+$')
                                             THEN TRY_CAST(replace(t_replies, ',', '') AS BIGINT) END
            WHEN contains(t_replies, 'Views') THEN TRY_CAST(regexp_extract(t_replies, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(t_replies, '^[+-]?[0-9]+$') THEN TRY_CAST(t_replies AS BIGINT) END AS replies,
       CASE WHEN contains(t_views, 'K') THEN TRY_CAST(trunc(TRY_CAST(replace(t_views, 'K', '') AS DOUBLE) * 1000) AS BIGINT)
            WHEN contains(t_views, 'M') THEN TRY_CAST(trunc(TRY_CAST(replace(t_views, 'M', '') AS DOUBLE) * 1000000) AS BIGINT)
            WHEN contains(t_views, ',') THEN CASE WHEN regexp_matches(replace(t_views, ',', ''), '^[+-]?[0-9]+$')
                                             THEN TRY_CAST(replace(t_views, ',', '') AS BIGINT) END
            WHEN contains(t_views, 'Views') THEN TRY_CAST(regexp_extract(t_views, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(t_views, '^[+-]?[0-9]+$') THEN TRY_CAST(t_views AS BIGINT) END AS views,
       CASE WHEN regexp_matches(posting_time,
                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}(Z|[+-]\d{2}:?\d{2})$')
            THEN TRY_CAST(posting_time AS TIMESTAMPTZ) END AS posting_time
FROM trimmed
