-- Per UTC hour of creation, the three most-liked distinct texts created in it.
WITH r AS (
  SELECT date_trunc('hour', coalesce(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'),
                                     try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z'),
                                     try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) AS h,
         text, coalesce(favorite_count, 0) AS fav, "user".screen_name AS screen_name,
         coalesce(retweet_count, 0) AS rt, fetched_at, TRY_CAST(id_str AS DECIMAL(38,0)) AS idn
  FROM tweets WHERE text <> ''),
b AS (
  SELECT h, text, fav, screen_name, rt FROM r WHERE h IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h, text ORDER BY fav DESC, fetched_at, idn, rt DESC, screen_name) = 1)
SELECT CAST(h AS TIMESTAMP) AS window_start,
       CAST(row_number() OVER (PARTITION BY h ORDER BY fav DESC, text) AS INTEGER) AS rank,
       text, fav AS favorite_count, screen_name, rt AS retweet_count
FROM b QUALIFY rank <= 3
