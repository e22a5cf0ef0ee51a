-- Raw rows read after their run date, posted after being read, or read more than a week after posting.
WITH typed AS ({typed}),
f AS (SELECT club, raw_followers AS followers, request_time, raw_posting_time AS posting_time, tweet,
             raw_retweet AS retweet, raw_likes AS likes, raw_replies AS replies, raw_views AS views, run_date,
             coalesce(CAST(request_time AS DATE) <> run_date, false) AS after_run_date,
             coalesce(posting_time > request_time, false) AS posted_after_read,
             coalesce(epoch_us(request_time) - epoch_us(posting_time) > 604800000000, false) AS stale
      FROM typed)
SELECT * FROM f WHERE after_run_date OR posted_after_read OR stale
