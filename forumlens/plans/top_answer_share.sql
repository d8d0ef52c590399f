-- Per answered question: answers, top answer (score desc, earlier time with null last, smaller id),
-- its score, and its share of the positive answer score (null when none is positive).
WITH a AS (SELECT id, parent_id, score, creation_date FROM (SELECT DISTINCT * FROM posts)
           WHERE post_type_id = 2 AND parent_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY score DESC, creation_date ASC NULLS LAST, id)
                AS rn FROM a),
s AS (SELECT parent_id, count(*) AS n, sum(CASE WHEN score > 0 THEN score END) AS pos FROM a GROUP BY parent_id)
SELECT s.parent_id AS question_id, s.n::BIGINT AS answers, r.id AS top_answer_id, r.score AS top_score,
       CASE WHEN s.pos > 0 THEN greatest(r.score, 0) / s.pos END AS top_share
FROM s JOIN r ON r.parent_id = s.parent_id AND r.rn = 1
