-- Mentions per exact keyword over all archived rows.
SELECT kw AS keyword, count(*) AS mentions
FROM (SELECT unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS kw
      FROM tweets WHERE text IS NOT NULL) t
WHERE lower(kw) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s')
GROUP BY kw
