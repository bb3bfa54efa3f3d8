-- Per exact non-empty text: most likes, with author and reposts of the earliest row having them.
WITH r AS (
  SELECT text, coalesce(favorite_count, 0) AS fav, "user".screen_name AS screen_name,
         coalesce(retweet_count, 0) AS rt, fetched_at, TRY_CAST(id_str AS DECIMAL(38,0)) AS idn
  FROM tweets WHERE text <> '')
SELECT text, fav AS favorite_count, screen_name, rt AS retweet_count
FROM r QUALIFY row_number() OVER (PARTITION BY text ORDER BY fav DESC, fetched_at, idn, rt DESC, screen_name) = 1
