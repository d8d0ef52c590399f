-- The staged comments hold each distinct comment row once.
SELECT DISTINCT * FROM comments
