-- Both rates per commenter over the whole table, as in batch.
WITH m AS (
  SELECT user_id, date_trunc('month', creation_date) AS mon, count(*) AS n,
         min(creation_date) AS lo, max(creation_date) AS hi
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id, mon),
s AS (SELECT user_id, sum(n) AS n, count(*) AS months, min(lo) AS lo, max(hi) AS hi FROM m GROUP BY user_id),
e AS (SELECT *, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)
                - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo))
                       THEN 1 ELSE 0 END + 1 AS d FROM s)
SELECT user_id, ((200 * n + d) // (2 * d))::DOUBLE / 100 AS AverageComment_OverPeriod,
       ((2 * n + months) // (2 * months))::INTEGER AS AverageValue_OverActiveMonths
FROM e
