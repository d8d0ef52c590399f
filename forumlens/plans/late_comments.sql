-- Dated comments earlier than their post ('before_post') or after 2021-06-30 23:59:59 ('after_dump').
WITH c AS (SELECT DISTINCT * FROM comments WHERE creation_date IS NOT NULL),
p AS (SELECT DISTINCT id, creation_date FROM posts)
SELECT c.id, c.post_id, c.creation_date, p.creation_date AS post_created,
       CASE WHEN c.creation_date < p.creation_date THEN 'before_post' ELSE 'after_dump' END AS kind
FROM c LEFT JOIN p ON c.post_id = p.id
WHERE c.creation_date < p.creation_date OR c.creation_date > TIMESTAMP '2021-06-30 23:59:59'
