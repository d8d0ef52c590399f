-- Each distinct award with exact-match Editor and Critic indicators.
SELECT id, user_id, name,
       CASE WHEN name = 'Editor' THEN 1 ELSE 0 END::INTEGER AS is_Editor,
       CASE WHEN name = 'Critic' THEN 1 ELSE 0 END::INTEGER AS is_critic
FROM (SELECT DISTINCT * FROM badges)
