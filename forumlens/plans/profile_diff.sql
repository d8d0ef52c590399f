-- Ids whose features differ between as_of 2021-03-31 and 2021-06-30. Only the 90-day post count
-- depends on as_of, so a feature differs exactly when the two recent counts differ (nulls equal).
WITH p AS (SELECT DISTINCT * FROM posts),
ids AS (SELECT DISTINCT id FROM users),
r AS (
  SELECT owner_user_id AS uid,
         nullif(count(*) FILTER (WHERE creation_date >= TIMESTAMP '2020-12-31 00:00:00'), 0) AS old_n,
         nullif(count(*) FILTER (WHERE creation_date >= TIMESTAMP '2021-04-01 00:00:00'), 0) AS new_n
  FROM p WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id)
SELECT ids.id AS Id, 'PostsCountLast90Days' AS changed
FROM ids JOIN r ON ids.id = r.uid
WHERE r.old_n IS DISTINCT FROM r.new_n
