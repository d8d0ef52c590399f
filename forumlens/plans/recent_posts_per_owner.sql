-- Distinct posts per owner created on or after the 90-day cutoff of 2021-06-30.
SELECT owner_user_id, count(*)::BIGINT AS PostsCountLast90Days
FROM (SELECT DISTINCT * FROM posts)
WHERE owner_user_id IS NOT NULL AND creation_date >= TIMESTAMP '2021-04-01 00:00:00'
GROUP BY owner_user_id
