-- Users who commented in both months, for every pair of months with comments (exact for up to 16,384 commenters).
WITH c AS (
  SELECT DISTINCT date_trunc('month', creation_date)::DATE AS month, user_id FROM comments WHERE user_id IS NOT NULL AND creation_date IS NOT NULL),
m AS (SELECT DISTINCT month FROM c),
both_months AS (SELECT a.month, b.month AS later_month, count(*) AS n FROM c a JOIN c b ON a.user_id = b.user_id AND a.month < b.month GROUP BY ALL)
SELECT a.month, b.month AS later_month, coalesce(n, 0) AS active_in_both
FROM m a JOIN m b ON a.month < b.month LEFT JOIN both_months x ON x.month = a.month AND x.later_month = b.month
