-- Per referring column: non-null references, references to missing ids, distinct missing ids.
WITH u AS (SELECT DISTINCT id FROM users),
pi AS (SELECT DISTINCT id FROM posts),
p AS (SELECT DISTINCT * FROM posts),
c AS (SELECT DISTINCT * FROM comments),
b AS (SELECT DISTINCT * FROM badges)
SELECT 'posts.owner_user_id' AS reference, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE owner_user_id NOT IN (SELECT id FROM u))::BIGINT AS orphan_rows,
       count(DISTINCT owner_user_id) FILTER (WHERE owner_user_id NOT IN (SELECT id FROM u))::BIGINT AS orphan_keys
FROM p WHERE owner_user_id IS NOT NULL
UNION ALL
SELECT 'comments.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM u)),
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM u))
FROM c WHERE user_id IS NOT NULL
UNION ALL
SELECT 'badges.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM u)),
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM u))
FROM b WHERE user_id IS NOT NULL
UNION ALL
SELECT 'comments.post_id', count(*), count(*) FILTER (WHERE post_id NOT IN (SELECT id FROM pi)),
       count(DISTINCT post_id) FILTER (WHERE post_id NOT IN (SELECT id FROM pi))
FROM c WHERE post_id IS NOT NULL
