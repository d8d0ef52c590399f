-- Per owner over the whole table: total posts, recent posts (null when none), last commented post.
SELECT owner_user_id, count(*)::BIGINT AS TotalPostsCount,
       nullif(count(*) FILTER (WHERE creation_date >= TIMESTAMP '2021-04-01 00:00:00'), 0)::BIGINT AS PostsCountLast90Days,
       max(CASE WHEN comment_count >= 1 THEN creation_date END) AS Last_creationDate
FROM (SELECT DISTINCT * FROM posts) WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
