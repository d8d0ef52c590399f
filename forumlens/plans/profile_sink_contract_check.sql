-- Per profile column: nulls, varchar values over 255 characters, values not fitting the legacy int columns.
WITH
u AS (SELECT DISTINCT * FROM users),
p AS (SELECT DISTINCT * FROM posts),
c AS (SELECT DISTINCT * FROM comments),
b AS (SELECT DISTINCT * FROM badges),
pf AS (
  SELECT owner_user_id AS uid,
         max(CASE WHEN comment_count >= 1 THEN creation_date END) AS Last_creationDate,
         count(*)::BIGINT AS TotalPostsCount,
         nullif(count(*) FILTER (WHERE creation_date >= TIMESTAMP '2021-04-01 00:00:00'), 0)::BIGINT
           AS PostsCountLast90Days
  FROM p WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id),
bf AS (
  SELECT user_id AS uid,
         max(CASE WHEN name = 'Editor' THEN 1 ELSE 0 END)::INTEGER AS is_Editor,
         max(CASE WHEN name = 'Critic' THEN 1 ELSE 0 END)::INTEGER AS is_critic
  FROM b WHERE user_id IS NOT NULL GROUP BY user_id),
cm AS (
  SELECT user_id, date_trunc('month', creation_date) AS mon, count(*) AS n,
         min(creation_date) AS lo, max(creation_date) AS hi
  FROM c WHERE user_id IS NOT NULL GROUP BY user_id, mon),
cs AS (
  SELECT user_id AS uid, sum(n) AS n, count(*) AS months, min(lo) AS lo, max(hi) AS hi
  FROM cm GROUP BY user_id),
cf AS (
  SELECT uid,
         ((200 * n + d) // (2 * d))::DOUBLE / 100 AS AverageComment_OverPeriod,
         ((2 * n + months) // (2 * months))::INTEGER AS AverageValue_OverActiveMonths
  FROM (SELECT *, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)
                  - CASE WHEN day(hi) < day(lo) AND NOT (hi::DATE = last_day(hi) AND lo::DATE = last_day(lo))
                         THEN 1 ELSE 0 END + 1 AS d
        FROM cs)),
profile AS (
  SELECT u.id AS Id, u.reputation AS Reputation, u.creation_date AS CreationDate,
         u.display_name AS DisplayName, u.website_url AS WebsiteUrl, u.last_access_date AS LastAccessDate,
         u.location AS _Location, u.views AS Views, u.up_votes AS UpVotes, u.down_votes AS DownVotes,
         u.profile_image_url AS ProfileImageUrl, u.account_id AS AccountId,
         pf.Last_creationDate, pf.TotalPostsCount, pf.PostsCountLast90Days, bf.is_Editor, bf.is_critic,
         cf.AverageComment_OverPeriod, cf.AverageValue_OverActiveMonths
  FROM u LEFT JOIN pf ON u.id = pf.uid LEFT JOIN bf ON u.id = bf.uid LEFT JOIN cf ON u.id = cf.uid)
SELECT 'Id' AS column_name, 'int' AS target_type, count(*) FILTER (WHERE Id IS NULL)::BIGINT AS null_count, 0::BIGINT AS too_long,
       count(*) FILTER (WHERE Id < -2147483648 OR Id > 2147483647)::BIGINT AS not_fitting FROM profile
UNION ALL SELECT 'Reputation', 'int', count(*) FILTER (WHERE Reputation IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'CreationDate', 'timestamp', count(*) FILTER (WHERE CreationDate IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'DisplayName', 'varchar(255)', count(*) FILTER (WHERE DisplayName IS NULL),
                 count(*) FILTER (WHERE length(DisplayName) > 255), 0 FROM profile
UNION ALL SELECT 'WebsiteUrl', 'int', count(*) FILTER (WHERE WebsiteUrl IS NULL), 0,
                 count(*) FILTER (WHERE WebsiteUrl IS NOT NULL AND NOT (regexp_full_match(WebsiteUrl, '[+-]?[0-9]+')
                                  AND TRY_CAST(WebsiteUrl AS INTEGER) IS NOT NULL)) FROM profile
UNION ALL SELECT 'LastAccessDate', 'timestamp', count(*) FILTER (WHERE LastAccessDate IS NULL), 0, 0 FROM profile
UNION ALL SELECT '_Location', 'varchar(255)', count(*) FILTER (WHERE _Location IS NULL),
                 count(*) FILTER (WHERE length(_Location) > 255), 0 FROM profile
UNION ALL SELECT 'Views', 'int', count(*) FILTER (WHERE Views IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'UpVotes', 'int', count(*) FILTER (WHERE UpVotes IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'DownVotes', 'int', count(*) FILTER (WHERE DownVotes IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'ProfileImageUrl', 'varchar(255)', count(*) FILTER (WHERE ProfileImageUrl IS NULL),
                 count(*) FILTER (WHERE length(ProfileImageUrl) > 255), 0 FROM profile
UNION ALL SELECT 'AccountId', 'int', count(*) FILTER (WHERE AccountId IS NULL), 0,
                 count(*) FILTER (WHERE AccountId < -2147483648 OR AccountId > 2147483647) FROM profile
UNION ALL SELECT 'Last_creationDate', 'timestamp', count(*) FILTER (WHERE Last_creationDate IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'TotalPostsCount', 'int', count(*) FILTER (WHERE TotalPostsCount IS NULL), 0,
                 count(*) FILTER (WHERE TotalPostsCount > 2147483647) FROM profile
UNION ALL SELECT 'PostsCountLast90Days', 'int', count(*) FILTER (WHERE PostsCountLast90Days IS NULL), 0,
                 count(*) FILTER (WHERE PostsCountLast90Days > 2147483647) FROM profile
UNION ALL SELECT 'is_Editor', 'int', count(*) FILTER (WHERE is_Editor IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'is_critic', 'int', count(*) FILTER (WHERE is_critic IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'AverageComment_OverPeriod', 'float', count(*) FILTER (WHERE AverageComment_OverPeriod IS NULL), 0, 0 FROM profile
UNION ALL SELECT 'AverageValue_OverActiveMonths', 'float', count(*) FILTER (WHERE AverageValue_OverActiveMonths IS NULL), 0, 0 FROM profile
