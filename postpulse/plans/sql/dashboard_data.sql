-- The dashboard: top six keywords, locations and texts, and the archive's sentiment shares.
WITH kw AS (
  SELECT kw AS keyword, count(*) AS mentions
  FROM (SELECT unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS kw
        FROM tweets WHERE text IS NOT NULL) t
  WHERE lower(kw) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s')
  GROUP BY kw),
loc AS (SELECT "user".location AS location, count(*) AS post_count FROM tweets WHERE "user".location <> '' GROUP BY 1),
r AS (
  SELECT text, coalesce(favorite_count, 0) AS fav, "user".screen_name AS screen_name,
         coalesce(retweet_count, 0) AS rt, fetched_at, TRY_CAST(id_str AS DECIMAL(38,0)) AS idn
  FROM tweets WHERE text <> ''),
b AS (SELECT text, fav, screen_name, rt FROM r
      QUALIFY row_number() OVER (PARTITION BY text ORDER BY fav DESC, fetched_at, idn, rt DESC, screen_name) = 1),
sc AS (
  SELECT coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score FROM tweets t),
c AS (SELECT count_if(score > 0) AS p, count_if(score = 0) AS u, count_if(score < 0) AS n FROM sc),
ranks AS (
SELECT 'keywords' AS section, CAST(row_number() OVER (ORDER BY mentions DESC, keyword) AS INTEGER) AS rank,
       keyword AS item, mentions AS score, NULL::VARCHAR AS screen_name, NULL::BIGINT AS retweet_count
FROM kw QUALIFY rank <= 6
UNION ALL
SELECT 'locations', CAST(row_number() OVER (ORDER BY post_count DESC, location) AS INTEGER) AS rank,
       location, post_count, NULL, NULL
FROM loc QUALIFY rank <= 6
UNION ALL
SELECT 'posts', CAST(row_number() OVER (ORDER BY fav DESC, text) AS INTEGER) AS rank, text, fav, screen_name, rt
FROM b QUALIFY rank <= 6
)
SELECT *, NULL::DOUBLE AS share FROM ranks
UNION ALL SELECT 'sentiment', 1, 'Positive', p, NULL, NULL, round(p / (p + u + n), 6) FROM c
UNION ALL SELECT 'sentiment', 2, 'Neutral', u, NULL, NULL, round(u / (p + u + n), 6) FROM c
UNION ALL SELECT 'sentiment', 3, 'Negative', n, NULL, NULL, round(n / (p + u + n), 6) FROM c
