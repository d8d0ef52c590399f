-- The staged users table: exactly the distinct rows of the input.
SELECT DISTINCT * FROM users
