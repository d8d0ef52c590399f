-- Distinct posts rows breaking at least one rule, with the codes of every broken rule.
WITH p AS (SELECT DISTINCT * FROM posts),
q AS (SELECT DISTINCT id FROM p WHERE post_type_id = 1),
uid AS (SELECT DISTINCT id FROM users),
r AS (
  SELECT p.id, concat_ws(',',
    CASE WHEN creation_date IS NULL THEN 'R1' END,
    CASE WHEN creation_date > TIMESTAMP '2021-06-30 23:59:59' THEN 'R2' END,
    CASE WHEN (post_type_id = 2 AND parent_id IS NULL) OR (post_type_id <> 2 AND parent_id IS NOT NULL) THEN 'R3' END,
    CASE WHEN parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM q) THEN 'R4' END,
    CASE WHEN comment_count IS NULL OR comment_count < 0 THEN 'R5' END,
    CASE WHEN owner_user_id IS NULL AND (owner_display_name IS NULL OR owner_display_name = '') THEN 'R6' END,
    CASE WHEN owner_user_id IS NOT NULL AND owner_user_id NOT IN (SELECT id FROM uid) THEN 'R7' END) AS rules
  FROM p)
SELECT id, rules FROM r WHERE rules <> ''
