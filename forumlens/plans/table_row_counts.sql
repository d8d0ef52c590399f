-- Rows, distinct rows and distinct first-column values of every input table.
SELECT 'users' AS table_name, (SELECT count(*) FROM users)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users))::BIGINT AS distinct_rows,
       (SELECT count(DISTINCT id) FROM users)::BIGINT AS distinct_ids
UNION ALL SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)),
                 (SELECT count(DISTINCT id) FROM posts)
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM (SELECT DISTINCT * FROM comments)),
                 (SELECT count(DISTINCT id) FROM comments)
UNION ALL SELECT 'badges', (SELECT count(*) FROM badges), (SELECT count(*) FROM (SELECT DISTINCT * FROM badges)),
                 (SELECT count(DISTINCT id) FROM badges)
UNION ALL SELECT 'position_reports', (SELECT count(*) FROM position_reports),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM position_reports)),
                 (SELECT count(DISTINCT report_id) FROM position_reports)
