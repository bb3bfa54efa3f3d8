-- Keyword, location and most-liked-text rankings of each search's matched posts.
WITH sp AS (
WITH latest AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id_str
              ORDER BY fetched_at DESC, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST, text,
                   created_at NULLS LAST, lang NULLS LAST) = 1),
  cand AS (
    SELECT id_str,
           coalesce(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'),
                    try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z'),
                    try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f%z')) AS created_at,
           text, "user".screen_name AS screen_name, "user".location AS location,
           coalesce(favorite_count, 0) AS favorite_count, coalesce(retweet_count, 0) AS retweet_count,
           TRY_CAST(id_str AS DECIMAL(38,0)) AS idn,
           list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS w
    FROM latest),
  req AS (
    SELECT search_id, query, since,
           CASE WHEN max_results IS NULL THEN NULL ELSE least(greatest(max_results, 10), 100) END AS n,
           list_distinct(regexp_extract_all(lower(query), '[\p{L}\p{N}_]+')) AS qw
    FROM searches)
  SELECT search_id, query,
         CAST(row_number() OVER (PARTITION BY search_id ORDER BY c.created_at DESC, idn DESC) AS INTEGER) AS rank,
         id_str, CAST(c.created_at AS TIMESTAMP) AS created_at, text, screen_name, location, favorite_count, retweet_count
  FROM req r JOIN cand c
    ON len(r.qw) > 0 AND list_has_all(c.w, r.qw) AND c.created_at IS NOT NULL
       AND (r.since IS NULL OR c.created_at >= r.since)
  QUALIFY n IS NULL OR rank <= n
)
, kc AS (SELECT search_id, keyword, count(*) AS mentions FROM (SELECT search_id, unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS keyword FROM sp) k
WHERE lower(keyword) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s') GROUP BY search_id, keyword),
lc AS (SELECT search_id, location, count(*) AS post_count FROM sp WHERE location <> '' GROUP BY search_id, location),
b AS (SELECT search_id, text, favorite_count, screen_name, retweet_count FROM sp
  QUALIFY row_number() OVER (PARTITION BY search_id, text ORDER BY favorite_count DESC, created_at, TRY_CAST(id_str AS DECIMAL(38,0))) = 1)
SELECT search_id, 'keywords' AS section, CAST(row_number() OVER (PARTITION BY search_id ORDER BY mentions DESC, keyword) AS INTEGER) AS rank,
       keyword AS item, mentions AS score, NULL::VARCHAR AS screen_name, NULL::BIGINT AS retweet_count FROM kc QUALIFY rank <= 6
UNION ALL
SELECT search_id, 'locations', CAST(row_number() OVER (PARTITION BY search_id ORDER BY post_count DESC, location) AS INTEGER) AS rank,
       location, post_count, NULL, NULL FROM lc QUALIFY rank <= 6
UNION ALL
SELECT search_id, 'posts', CAST(row_number() OVER (PARTITION BY search_id ORDER BY favorite_count DESC, text) AS INTEGER) AS rank,
       text, favorite_count, screen_name, retweet_count FROM b QUALIFY rank <= 6
