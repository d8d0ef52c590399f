-- Each distinct comment with its author's features at the end of the day before it.
WITH
u AS (SELECT id, min(creation_date)::DATE AS signup FROM users GROUP BY id),
p AS (SELECT DISTINCT id, owner_user_id, creation_date, comment_count FROM posts),
c AS (SELECT DISTINCT id, user_id, creation_date FROM comments),
b AS (SELECT DISTINCT id, user_id, name, date FROM badges),
moments AS (
  SELECT DISTINCT c.user_id AS uid, c.creation_date::DATE AS day
  FROM c JOIN u ON u.id = c.user_id AND u.signup < c.creation_date::DATE),
pf AS (
  SELECT uid, day, max(CASE WHEN comment_count >= 1 THEN creation_date END) AS Last_creationDate, count(*) AS TotalPostsCount,
         nullif(count(*) FILTER (WHERE creation_date::DATE >= day - 91), 0) AS PostsCountLast90Days
  FROM moments JOIN p ON p.owner_user_id = uid AND p.creation_date < day GROUP BY uid, day),
bf AS (
  SELECT uid, day, max((name = 'Editor')::INTEGER) AS is_Editor, max((name = 'Critic')::INTEGER) AS is_critic
  FROM moments JOIN b ON b.user_id = uid AND (b.date < day OR b.date IS NULL) GROUP BY uid, day),
cs AS (
  SELECT uid, day, count(*) AS n, count(DISTINCT date_trunc('month', creation_date)) AS months, min(creation_date) AS lo, max(creation_date) AS hi
  FROM moments JOIN c ON c.user_id = uid AND c.creation_date < day GROUP BY uid, day),
cf AS (
  SELECT uid, day, ((200 * n + d) // (2 * d))::DOUBLE / 100 AS AverageComment_OverPeriod,
         ((2 * n + months) // (2 * months))::INTEGER AS AverageValue_OverActiveMonths
  FROM (SELECT *, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)
                  - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo)) THEN 1 ELSE 0 END + 1 AS d
        FROM cs))
SELECT c.id, c.user_id, c.creation_date, Last_creationDate, TotalPostsCount, PostsCountLast90Days, is_Editor, is_critic,
       AverageComment_OverPeriod, AverageValue_OverActiveMonths
FROM c
LEFT JOIN pf ON pf.uid = c.user_id AND pf.day = c.creation_date::DATE
LEFT JOIN bf ON bf.uid = c.user_id AND bf.day = c.creation_date::DATE
LEFT JOIN cf ON cf.uid = c.user_id AND cf.day = c.creation_date::DATE
