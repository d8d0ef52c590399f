-- Active users per sign-up month cohort and whole calendar months after sign-up.
WITH co AS (SELECT id AS user_id, date_trunc('month', min(creation_date))::DATE AS cohort_month
            FROM (SELECT DISTINCT * FROM users) GROUP BY id),
act AS (SELECT DISTINCT user_id, month FROM (
          SELECT owner_user_id AS user_id, date_trunc('month', creation_date)::DATE AS month FROM posts
          WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
          UNION ALL
          SELECT user_id, date_trunc('month', creation_date)::DATE FROM comments
          WHERE user_id IS NOT NULL AND creation_date IS NOT NULL)),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month),
j AS (SELECT co.cohort_month, a.user_id,
             ((year(a.month) - year(co.cohort_month)) * 12 + month(a.month) - month(co.cohort_month))::INTEGER
               AS months_after
      FROM act a JOIN co ON a.user_id = co.user_id)
SELECT j.cohort_month, j.months_after, sz.cohort_size::BIGINT AS cohort_size,
       count(DISTINCT j.user_id)::BIGINT AS active_users,
       count(DISTINCT j.user_id) / sz.cohort_size AS retention
FROM j JOIN sz ON j.cohort_month = sz.cohort_month
GROUP BY j.cohort_month, j.months_after, sz.cohort_size
