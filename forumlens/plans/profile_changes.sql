-- The features of every user on every day from sign-up to 2021-06-30, reduced to the days on which any differs.
WITH
u AS (SELECT id, min(creation_date)::DATE AS signup FROM users GROUP BY id),
p AS (SELECT DISTINCT id, owner_user_id AS uid, creation_date AS ts, comment_count FROM posts WHERE creation_date IS NOT NULL),
c AS (SELECT DISTINCT id, user_id AS uid, creation_date AS ts FROM comments WHERE creation_date IS NOT NULL),
b AS (SELECT DISTINCT id, user_id AS uid, coalesce(date, TIMESTAMP '1900-01-01') AS ts, name FROM badges),
first_days AS (
  SELECT id, least(signup, (SELECT min(ts)::DATE FROM p WHERE uid = id), (SELECT min(ts)::DATE FROM c WHERE uid = id)) AS first_day, signup FROM u),
grid AS (SELECT id, signup, unnest(generate_series(first_day, DATE '2021-06-30', INTERVAL 1 DAY))::DATE AS day FROM first_days),
pd AS (SELECT uid, ts::DATE AS day, count(*) AS posts, max(CASE WHEN comment_count >= 1 THEN ts END) AS commented FROM p GROUP BY uid, day),
cd AS (SELECT uid, ts::DATE AS day, count(*) AS comments, min(ts) AS lo, max(ts) AS hi FROM c GROUP BY uid, day),
cm AS (SELECT uid, min(ts)::DATE AS day, 1 AS new_month FROM c GROUP BY uid, date_trunc('month', ts)),
bd AS (
  SELECT uid, greatest(ts::DATE, first_day) AS day, max((name = 'Editor')::INTEGER) AS editor, max((name = 'Critic')::INTEGER) AS critic
  FROM b JOIN first_days f ON f.id = uid GROUP BY ALL),
running AS (
  SELECT g.id, g.day, signup, max(commented) OVER w AS last_commented, sum(posts) OVER w AS total,
         sum(posts) OVER (PARTITION BY g.id ORDER BY g.day ROWS BETWEEN 90 PRECEDING AND CURRENT ROW) AS recent,
         max(editor) OVER w AS editor, max(critic) OVER w AS critic, sum(comments) OVER w AS n, sum(new_month) OVER w AS months,
         min(lo) OVER w AS lo, max(hi) OVER w AS hi
  FROM grid g LEFT JOIN pd ON pd.uid = g.id AND pd.day = g.day LEFT JOIN cd ON cd.uid = g.id AND cd.day = g.day
  LEFT JOIN cm ON cm.uid = g.id AND cm.day = g.day LEFT JOIN bd ON bd.uid = g.id AND bd.day = g.day
  WINDOW w AS (PARTITION BY g.id ORDER BY g.day)),
features AS (
  SELECT id AS Id, day, signup, last_commented AS Last_creationDate, total::BIGINT AS TotalPostsCount, recent::BIGINT AS PostsCountLast90Days,
         editor AS is_Editor, critic AS is_critic, ((200 * n + d) // (2 * d))::DOUBLE / 100 AS AverageComment_OverPeriod,
         ((2 * n + months) // (2 * months))::INTEGER AS AverageValue_OverActiveMonths
  FROM (SELECT *, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)
                  - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo)) THEN 1 ELSE 0 END + 1 AS d
        FROM running)),
compared AS (
  SELECT *, row(Last_creationDate, TotalPostsCount, PostsCountLast90Days, is_Editor, is_critic, AverageComment_OverPeriod,
                AverageValue_OverActiveMonths) AS now,
         lag(now) OVER (PARTITION BY Id ORDER BY day) AS before
  FROM features)
SELECT Id, day, Last_creationDate, TotalPostsCount, PostsCountLast90Days, is_Editor, is_critic, AverageComment_OverPeriod,
       AverageValue_OverActiveMonths
FROM compared WHERE day = signup OR (day > signup AND now IS DISTINCT FROM before)
