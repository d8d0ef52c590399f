-- Distinct comments rows breaking at least one rule, with the codes of every broken rule.
WITH c AS (SELECT DISTINCT * FROM comments),
p AS (SELECT id, min(creation_date) AS created FROM (SELECT DISTINCT * FROM posts) GROUP BY id),
uid AS (SELECT DISTINCT id FROM users),
r AS (
  SELECT c.id, concat_ws(',',
    CASE WHEN c.creation_date IS NULL THEN 'R1' END,
    CASE WHEN c.creation_date > TIMESTAMP '2021-06-30 23:59:59' THEN 'R2' END,
    CASE WHEN p.id IS NULL THEN 'R3' END,
    CASE WHEN c.creation_date < p.created THEN 'R4' END,
    CASE WHEN c.user_id IS NULL THEN 'R5' END,
    CASE WHEN c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM uid) THEN 'R6' END,
    CASE WHEN regexp_full_match(c.text, '[ \t\n\r\f\v]*') THEN 'R7' END) AS rules
  FROM c LEFT JOIN p ON c.post_id = p.id)
SELECT id, rules FROM r WHERE rules <> ''
