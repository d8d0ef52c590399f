-- Rows read and distinct rows staged for each of the four dump tables.
SELECT 'users' AS table_name, (SELECT count(*) FROM users)::BIGINT AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users))::BIGINT AS rows_staged
UNION ALL SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(*) FROM (SELECT DISTINCT * FROM posts))
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM (SELECT DISTINCT * FROM comments))
UNION ALL SELECT 'badges', (SELECT count(*) FROM badges), (SELECT count(*) FROM (SELECT DISTINCT * FROM badges))
