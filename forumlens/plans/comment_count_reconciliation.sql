-- Posts whose stored comment counter is null or differs from the distinct comments naming them.
WITH p AS (SELECT DISTINCT id, comment_count FROM (SELECT DISTINCT * FROM posts)),
a AS (SELECT post_id, count(*) AS n FROM (SELECT DISTINCT * FROM comments) GROUP BY post_id)
SELECT p.id AS post_id, p.comment_count AS stored, coalesce(a.n, 0)::BIGINT AS actual,
       (p.comment_count - coalesce(a.n, 0))::BIGINT AS difference
FROM p LEFT JOIN a ON a.post_id = p.id
WHERE p.comment_count IS NULL OR p.comment_count <> coalesce(a.n, 0)
