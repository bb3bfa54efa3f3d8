-- Archived rows per exact non-empty author location and UTC hour of creation.
WITH t AS (
  SELECT "user".location AS location,
         coalesce(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'),
                  try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z'),
                  try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f%z')) AS c
  FROM tweets)
SELECT CAST(date_trunc('hour', c) AS TIMESTAMP) AS window_start, location, count(*) AS post_count
FROM t WHERE c IS NOT NULL AND location <> '' GROUP BY 1, 2
