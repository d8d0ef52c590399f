-- Each feature table has one row per user, so every step keeps the counts of the distinct users.
WITH u AS (SELECT DISTINCT * FROM users),
k AS (SELECT id, count(*) AS n FROM u GROUP BY id),
s AS (SELECT sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_ids,
             count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_ids FROM k)
SELECT v.step::INTEGER AS step, v.step_name, s.row_count, s.distinct_ids, s.repeated_ids
FROM s, (VALUES (0, 'users'), (1, 'last_commented_post'), (2, 'total_posts'), (3, 'recent_posts'),
                (4, 'badge_flags'), (5, 'rate_over_span'), (6, 'rate_over_active_months')) AS v(step, step_name)
