-- Distinct users rows breaking at least one rule, with the codes of every broken rule.
WITH u AS (SELECT DISTINCT * FROM users),
v AS (SELECT id, count(*) AS n FROM u GROUP BY id),
r AS (
  SELECT u.id, u.last_access_date, concat_ws(',',
    CASE WHEN display_name IS NULL OR trim(display_name) = '' THEN 'R1' END,
    CASE WHEN length(display_name) > 255 OR length(location) > 255 OR length(website_url) > 255
              OR length(profile_image_url) > 255 THEN 'R2' END,
    CASE WHEN last_access_date < creation_date THEN 'R3' END,
    CASE WHEN creation_date > TIMESTAMP '2021-06-30 23:59:59' THEN 'R4' END,
    CASE WHEN reputation < 1 OR views < 0 OR up_votes < 0 OR down_votes < 0 THEN 'R5' END,
    CASE WHEN v.n > 1 THEN 'R6' END) AS rules
  FROM u JOIN v ON u.id = v.id)
SELECT id, last_access_date, rules FROM r WHERE rules <> ''
