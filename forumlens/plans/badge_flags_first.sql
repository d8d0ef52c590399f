-- Per badge holder: flags of the award with the smallest id.
WITH b AS (SELECT DISTINCT * FROM badges WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(id) AS first_badge_id FROM b GROUP BY user_id)
SELECT f.user_id, f.first_badge_id,
       CASE WHEN b.name = 'Editor' THEN 1 ELSE 0 END::INTEGER AS is_Editor,
       CASE WHEN b.name = 'Critic' THEN 1 ELSE 0 END::INTEGER AS is_critic
FROM f JOIN b ON b.id = f.first_badge_id AND b.user_id = f.user_id
