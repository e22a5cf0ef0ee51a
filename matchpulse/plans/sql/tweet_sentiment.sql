-- Lexicon sentiment of every distinct tweet text.
WITH lex AS (
    SELECT lower(trim(token)) AS token, avg(valence) AS valence
    FROM lexicon WHERE valence IS NOT NULL GROUP BY 1
), texts AS (
    SELECT DISTINCT tweet FROM tweet_snapshots WHERE tweet IS NOT NULL
), toks AS (
    SELECT tweet,
           list_filter(list_transform(regexp_split_to_array(tweet, '\s+'),
                       lambda w: lower(regexp_replace(w, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g'))),
                       lambda w: w <> '') AS t
    FROM texts
), flat AS (
    SELECT tweet, t, unnest(range(1, len(t) + 1)) AS i FROM toks
), scored AS (
    SELECT f.tweet,
           sum(l.valence * CASE WHEN len(list_filter(f.t[greatest(f.i - 3, 1):f.i - 1],
                                     lambda x: x IN ('not', 'never', 'no', 'isn''t', 'don''t', 'wasn''t'))) > 0
                                THEN -0.74 ELSE 1.0 END) AS s
    FROM flat f JOIN lex l ON l.token = f.t[f.i]
    GROUP BY f.tweet
)
SELECT x.tweet, round(coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15), 4) AS sentiment
FROM texts x LEFT JOIN scored USING (tweet)
