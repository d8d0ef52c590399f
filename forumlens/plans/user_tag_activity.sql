-- Per user and tag: distinct questions asked and answers given (an answer takes its question's
-- tags), and their summed score.
WITH p AS (SELECT DISTINCT * FROM posts),
t AS (SELECT DISTINCT id AS question_id, unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag
      FROM p WHERE post_type_id = 1 AND tags IS NOT NULL),
x AS (SELECT id AS question_id, owner_user_id AS user_id, score, 1 AS q, 0 AS a FROM p
      WHERE post_type_id = 1 AND owner_user_id IS NOT NULL
      UNION ALL
      SELECT parent_id, owner_user_id, score, 0, 1 FROM p
      WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND parent_id IS NOT NULL)
SELECT x.user_id, t.tag, sum(q)::BIGINT AS questions, sum(a)::BIGINT AS answers, sum(score)::BIGINT AS score
FROM x JOIN t ON x.question_id = t.question_id
GROUP BY x.user_id, t.tag
