-- Per calendar month: new users, questions, answers, comments and distinct active users.
WITH u AS (SELECT DISTINCT * FROM users),
p AS (SELECT DISTINCT * FROM posts WHERE creation_date IS NOT NULL),
c AS (SELECT DISTINCT * FROM comments WHERE creation_date IS NOT NULL),
nu AS (SELECT date_trunc('month', m)::DATE AS month, count(*) AS n
       FROM (SELECT id, min(creation_date) AS m FROM u GROUP BY id) WHERE m IS NOT NULL GROUP BY 1),
pq AS (SELECT date_trunc('month', creation_date)::DATE AS month, count(*) FILTER (WHERE post_type_id = 1) AS q,
              count(*) FILTER (WHERE post_type_id = 2) AS a FROM p GROUP BY 1),
cc AS (SELECT date_trunc('month', creation_date)::DATE AS month, count(*) AS n FROM c GROUP BY 1),
au AS (SELECT month, count(DISTINCT uid) AS n FROM (
         SELECT date_trunc('month', creation_date)::DATE AS month, owner_user_id AS uid FROM p
         UNION ALL SELECT date_trunc('month', creation_date)::DATE, user_id FROM c)
       WHERE uid IS NOT NULL GROUP BY month),
months AS (SELECT month FROM nu UNION SELECT month FROM pq UNION SELECT month FROM cc UNION SELECT month FROM au)
SELECT m.month, coalesce(nu.n, 0)::BIGINT AS new_users, coalesce(pq.q, 0)::BIGINT AS questions,
       coalesce(pq.a, 0)::BIGINT AS answers, coalesce(cc.n, 0)::BIGINT AS comments,
       coalesce(au.n, 0)::BIGINT AS active_users
FROM months m LEFT JOIN nu USING (month) LEFT JOIN pq USING (month) LEFT JOIN cc USING (month)
     LEFT JOIN au USING (month)
WHERE coalesce(nu.n, 0) + coalesce(pq.q, 0) + coalesce(pq.a, 0) + coalesce(cc.n, 0) + coalesce(au.n, 0) > 0
