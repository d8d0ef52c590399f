-- Awards, distinct holders and first/last award time per stored (name, class).
SELECT name, class, count(*)::BIGINT AS awards, count(DISTINCT user_id)::BIGINT AS holders,
       min(date) AS first_awarded, max(date) AS last_awarded
FROM (SELECT DISTINCT * FROM badges)
GROUP BY name, class
