-- Distinct comments per commenter and calendar month (null times form a null month).
SELECT user_id, date_trunc('month', creation_date)::DATE AS comment_month, count(*)::BIGINT AS comment_count
FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL
GROUP BY user_id, comment_month
