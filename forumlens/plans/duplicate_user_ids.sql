-- Ids carried by two or more distinct users rows.
SELECT id, count(*)::BIGINT AS versions, min(last_access_date) AS first_access, max(last_access_date) AS last_access
FROM (SELECT DISTINCT * FROM users) GROUP BY id HAVING count(*) > 1
