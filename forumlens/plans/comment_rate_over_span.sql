-- Comments per month over the span, rounded half up to two decimals: (200n + d) // (2d) / 100.
WITH s AS (
  SELECT user_id, count(*) AS n, min(creation_date) AS lo, max(creation_date) AS hi
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id),
e AS (
  SELECT user_id, n, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)
         - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo))
                THEN 1 ELSE 0 END + 1 AS d
  FROM s)
SELECT user_id, ((200 * n + d) // (2 * d))::DOUBLE / 100 AS AverageComment_OverPeriod FROM e
