-- Every distinct users row with its distinct post count (null without posts).
WITH u AS (SELECT DISTINCT * FROM users),
t AS (SELECT owner_user_id, count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM posts)
      WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id)
SELECT u.id AS Id, t.n AS TotalPostsCount FROM u LEFT JOIN t ON u.id = t.owner_user_id
