-- Per commenter: distinct comments, first and last time, whole months elapsed between them.
WITH s AS (
  SELECT user_id, count(*)::BIGINT AS comment_count, min(creation_date) AS lo, max(creation_date) AS hi
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, comment_count, lo AS first_comment, hi AS last_comment,
       ((year(hi) - year(lo)) * 12 + month(hi) - month(lo)
        - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo))
               THEN 1 ELSE 0 END)::INTEGER AS elapsed_months
FROM s
