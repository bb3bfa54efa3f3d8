-- Per search, matched-post count and corpus length in code points.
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
SELECT s.search_id, s.query, count(sp.id_str) AS post_count,
       CASE WHEN count(sp.id_str) = 0 THEN 0 ELSE sum(length(sp.text)) + count(sp.id_str) - 1 END AS corpus_length
FROM searches s LEFT JOIN sp ON sp.search_id = s.search_id GROUP BY s.search_id, s.query
