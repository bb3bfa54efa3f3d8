-- Token occurrences whose lower-cased form is not a stop word.
SELECT id_str, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS keyword
FROM (SELECT id_str, regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
      FROM tweets WHERE text IS NOT NULL) t,
     generate_series(1, len(toks)) AS g(i)
WHERE lower(toks[i]) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s')
