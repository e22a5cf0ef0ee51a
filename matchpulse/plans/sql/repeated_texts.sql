-- Post texts used by two or more clubs, compared after Unicode NFC, trimming, space collapsing and lower-casing.
WITH posts AS ({posts}),
f AS (SELECT club, tweet,
             lower(regexp_replace(trim(nfc_normalize(tweet), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                                  '\s+', ' ', 'g')) AS text_form
      FROM posts)
SELECT text_form, count(DISTINCT club) AS clubs, count(*) AS posts, min(tweet) AS example
FROM f WHERE text_form <> '' GROUP BY text_form HAVING count(DISTINCT club) >= 2
