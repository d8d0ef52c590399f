-- Distinct posts per creation month folder (null times in one null-month folder).
SELECT date_trunc('month', creation_date)::DATE AS creation_month, count(*)::BIGINT AS row_count
FROM (SELECT DISTINCT * FROM posts) GROUP BY creation_month
