-- Users that neither own a post nor wrote a comment, with times from their newest version.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY last_access_date DESC NULLS LAST, reputation DESC, views DESC,
               creation_date NULLS FIRST, display_name NULLS FIRST, website_url NULLS FIRST,
               location NULLS FIRST, about_me NULLS FIRST, up_votes NULLS FIRST, down_votes NULLS FIRST,
               profile_image_url NULLS FIRST, account_id NULLS FIRST) AS rn
    FROM users) WHERE rn = 1)
SELECT id, creation_date, last_access_date FROM latest
WHERE id NOT IN (SELECT owner_user_id FROM posts WHERE owner_user_id IS NOT NULL)
  AND id NOT IN (SELECT user_id FROM comments WHERE user_id IS NOT NULL)
