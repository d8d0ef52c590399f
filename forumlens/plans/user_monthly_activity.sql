-- Distinct posts and comments per (user, calendar month), null users and times ignored.
WITH x AS (
  SELECT owner_user_id AS user_id, date_trunc('month', creation_date)::DATE AS month, 1 AS p, 0 AS c
  FROM (SELECT DISTINCT * FROM posts) WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
  UNION ALL
  SELECT user_id, date_trunc('month', creation_date)::DATE, 0, 1
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT user_id, month, sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments FROM x GROUP BY user_id, month
