-- Per tag: questions, share without an answer, median hours from question to first answer.
WITH p AS (SELECT DISTINCT * FROM posts),
a AS (SELECT parent_id, min(creation_date) AS answered FROM p WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY 1),
q AS (SELECT id, creation_date, unnest(list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))) AS tag FROM p WHERE post_type_id = 1)
SELECT tag, count(*)::BIGINT AS questions, avg((a.parent_id IS NULL)::INT) AS unanswered_share,
       median((epoch_us(answered) - epoch_us(creation_date)) / 3600000000.0) AS median_hours
FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY tag
