-- Newest creation time among each owner's distinct posts with at least one comment.
SELECT owner_user_id, max(creation_date) AS Last_creationDate
FROM (SELECT DISTINCT * FROM posts)
WHERE owner_user_id IS NOT NULL AND comment_count >= 1
GROUP BY owner_user_id
