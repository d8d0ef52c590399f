-- Per badge holder: holds an award named exactly 'Editor' / 'Critic'.
SELECT user_id,
       max(CASE WHEN name = 'Editor' THEN 1 ELSE 0 END)::INTEGER AS is_Editor,
       max(CASE WHEN name = 'Critic' THEN 1 ELSE 0 END)::INTEGER AS is_critic
FROM (SELECT DISTINCT * FROM badges)
WHERE user_id IS NOT NULL
GROUP BY user_id
