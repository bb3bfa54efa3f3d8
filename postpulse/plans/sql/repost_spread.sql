-- Distinct reposts and accounts per original author and text, after all 'RT @name:' prefixes are removed.
WITH r AS (
  SELECT regexp_extract(text, '^(?:RT @([A-Za-z0-9_]+):[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)+', 1) AS original_author,
         regexp_replace(text, '^(?:RT @[A-Za-z0-9_]+:[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)+', '') AS original_text,
         id_str, "user".id AS account,
         coalesce(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), try_strptime(created_at, '%Y-%m-%d %H:%M:%S+00:00')) AS posted_at
  FROM shared_posts)
SELECT original_author, original_text, count(DISTINCT id_str) AS reposts, count(DISTINCT account) AS accounts,
       min(posted_at) AS first_repost_at, max(posted_at) AS last_repost_at
FROM r WHERE original_author <> '' AND original_text <> '' GROUP BY ALL
