-- The staged comments table: exactly the distinct rows of the input.
SELECT DISTINCT * FROM comments
