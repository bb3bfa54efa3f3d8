-- Rows using each pair of distinct hashtags together, kept when at least five rows do.
WITH r AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(
           regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda t: t LIKE '#_%')) AS tags
  FROM tweets WHERE text IS NOT NULL),
u AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT a.tag AS keyword_a, b.tag AS keyword_b, count(*) AS posts
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
