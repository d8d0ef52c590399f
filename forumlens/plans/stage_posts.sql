-- The staged posts table: exactly the distinct rows of the input.
SELECT DISTINCT * FROM posts
