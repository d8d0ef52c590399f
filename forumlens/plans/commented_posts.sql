-- Post rows (repeats included) whose stored comment counter is at least 1.
SELECT * FROM posts WHERE comment_count >= 1
