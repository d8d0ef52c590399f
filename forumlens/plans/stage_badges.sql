-- The staged badges table: exactly the distinct rows of the input.
SELECT DISTINCT * FROM badges
