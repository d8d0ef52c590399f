-- Comments per active month, rounded half up to a whole number: (2n + m) // (2m).
WITH m AS (
  SELECT user_id, date_trunc('month', creation_date)::DATE AS mon, count(*) AS n
  FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id, mon),
s AS (SELECT user_id, sum(n) AS n, count(*) AS months FROM m GROUP BY user_id)
SELECT user_id, ((2 * n + months) // (2 * months))::INTEGER AS AverageValue_OverActiveMonths FROM s
