-- Post rows (repeats included) created on or after 2021-04-01 00:00 (as_of 2021-06-30 minus 90 days).
SELECT * FROM posts WHERE creation_date >= TIMESTAMP '2021-04-01 00:00:00'
