-- Per commenter: month groups (null-time group included), total, first and last month.
WITH m AS (
  SELECT user_id, date_trunc('month', creation_date)::DATE AS mon, count(*) AS n
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id, mon)
SELECT user_id, count(*)::BIGINT AS active_months, sum(n)::BIGINT AS total_comments,
       min(mon) AS first_month, max(mon) AS last_month
FROM m GROUP BY user_id
