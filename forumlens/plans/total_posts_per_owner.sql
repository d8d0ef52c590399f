-- Distinct posts per non-null owner.
SELECT owner_user_id, count(*)::BIGINT AS TotalPostsCount
FROM (SELECT DISTINCT * FROM posts)
WHERE owner_user_id IS NOT NULL
GROUP BY owner_user_id
