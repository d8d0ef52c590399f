-- Newest version per id: later access (null oldest), higher reputation, higher views, then smallest columns.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY last_access_date DESC NULLS LAST, reputation DESC, views DESC,
             id NULLS FIRST, reputation NULLS FIRST, creation_date NULLS FIRST, display_name NULLS FIRST,
             website_url NULLS FIRST, last_access_date NULLS FIRST, location NULLS FIRST, about_me NULLS FIRST,
             views NULLS FIRST, up_votes NULLS FIRST, down_votes NULLS FIRST, profile_image_url NULLS FIRST,
             account_id NULLS FIRST) AS rn
  FROM users)
WHERE rn = 1
