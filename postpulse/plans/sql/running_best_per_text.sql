-- The best row so far of its text at every input row, in arrival order.
WITH r AS (
  SELECT text, coalesce(favorite_count, 0) AS fav, "user".screen_name AS screen_name,
         coalesce(retweet_count, 0) AS rt, fetched_at, TRY_CAST(id_str AS DECIMAL(38,0)) AS idn
  FROM tweets WHERE text <> ''),
w AS (
  SELECT text, arg_min({'f': fav, 's': screen_name, 'r': rt}, (-CAST(fav AS HUGEINT), fetched_at, idn, -CAST(rt AS HUGEINT), screen_name IS NULL, screen_name))
           OVER (PARTITION BY text ORDER BY fetched_at, idn, fav DESC, rt DESC, screen_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM r)
SELECT text, b.f AS favorite_count, b.s AS screen_name, b.r AS retweet_count FROM w
