-- Per question: distinct answers, first answer time, hours from question to first answer.
WITH p AS (SELECT DISTINCT * FROM posts),
q AS (SELECT DISTINCT id, creation_date FROM p WHERE post_type_id = 1),
a AS (SELECT parent_id, count(*) AS n, min(creation_date) AS f FROM p
      WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.id AS question_id, coalesce(a.n, 0)::BIGINT AS answers, a.f AS first_answer_at,
       date_diff('microsecond', q.creation_date, a.f) / 3600000000.0 AS hours_to_first_answer
FROM q LEFT JOIN a ON a.parent_id = q.id
