-- Formatted tweets: typed counts, fidelity, elapsed hours, sentiment, reactions per hour.
WITH typed AS ({typed}),
sentiment AS ({sentiment}),
timed AS (
    SELECT *, floor(epoch(request_time))::BIGINT - floor(epoch(posting_time))::BIGINT AS secs FROM typed
),
measured AS (
    SELECT *, sign(secs) * ((abs(secs) + 18) // 36) / 100.0 AS elapsed_h FROM timed
)
SELECT m.club, m.followers, m.request_time, m.posting_time, m.tweet, m.retweet, m.likes, m.replies, m.views,
       (m.likes + m.replies + m.retweet)::DOUBLE / NULLIF(m.followers, 0) AS fidelity,
       m.elapsed_h, s.sentiment,
       (m.retweet + m.likes + m.replies)::DOUBLE / NULLIF(m.elapsed_h, 0) AS reaction_per_hour,
       m.run_date
FROM measured m LEFT JOIN sentiment s ON s.tweet = m.tweet
