-- Reposts of each original post: the post of the named author with the same text, or the same beginning if the repost was cut.
WITH latest AS (
  SELECT id_str, text, "user".screen_name AS screen_name, "user".id AS account,
         coalesce(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), try_strptime(created_at, '%Y-%m-%d %H:%M:%S+00:00')) AS posted_at,
         regexp_extract(text, '^(?:RT @([A-Za-z0-9_]+):[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)+', 1) AS author,
         regexp_replace(text, '^(?:RT @[A-Za-z0-9_]+:[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)+', '') AS copied
  FROM shared_posts
  QUALIFY row_number() OVER (PARTITION BY id_str
            ORDER BY fetched_at DESC, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST, text NULLS LAST,
                     created_at NULLS LAST, lang NULLS LAST) = 1),
originals AS (SELECT *, regexp_replace(text, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS body FROM latest WHERE author = '' AND text <> ''),
traced AS (
  SELECT r.id_str AS repost, arg_min(o.id_str, CAST(o.id_str AS HUGEINT)) AS id_str
  FROM latest r JOIN originals o ON o.screen_name = r.author
   AND (o.body = r.copied OR (r.copied LIKE '_%…' AND starts_with(o.body, left(r.copied, length(r.copied) - 1))))
  WHERE r.author <> '' AND r.copied <> '' GROUP BY r.id_str)
SELECT o.id_str, o.screen_name, o.text, count(r.id_str) AS reposts, count(DISTINCT r.account) AS accounts,
       min(r.posted_at) AS first_repost_at, max(r.posted_at) AS last_repost_at
FROM originals o LEFT JOIN traced t ON t.id_str = o.id_str LEFT JOIN latest r ON r.id_str = t.repost
GROUP BY o.id_str, o.screen_name, o.text
