-- Keyword mentions per UTC hour of creation, for rows with a readable creation time.
WITH t AS (
  SELECT text, coalesce(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'),
                        try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z'),
                        try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f%z')) AS c
  FROM tweets),
k AS (
  SELECT date_trunc('hour', c) AS window_start,
         unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS keyword
  FROM t WHERE c IS NOT NULL AND text IS NOT NULL)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, keyword, count(*) AS mentions
FROM k WHERE lower(keyword) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s')
GROUP BY 1, 2
