-- The ten users with the most distinct comments, ties to the smaller id.
WITH c AS (
  SELECT user_id, count(*)::BIGINT AS comment_count
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY comment_count DESC, user_id))::INTEGER AS rank, user_id, comment_count
FROM c ORDER BY comment_count DESC, user_id LIMIT 10
