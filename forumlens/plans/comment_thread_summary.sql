-- Per post with distinct comments: comments, distinct non-null commenters, comments by the post's owner.
WITH c AS (SELECT DISTINCT * FROM comments),
p AS (SELECT DISTINCT id, owner_user_id FROM posts)
SELECT c.post_id, count(*)::BIGINT AS comments, count(DISTINCT c.user_id)::BIGINT AS commenters,
       count(*) FILTER (WHERE c.user_id = p.owner_user_id)::BIGINT AS owner_comments,
       count(*) FILTER (WHERE c.user_id = p.owner_user_id) / count(*) AS owner_share
FROM c JOIN p ON c.post_id = p.id
GROUP BY c.post_id
