-- The keyword changelog replayed in arrival order (fetch time, id, position).
WITH occ AS (
  SELECT toks[i] AS keyword, fetched_at, TRY_CAST(id_str AS DECIMAL(38,0)) AS idn, i
  FROM (SELECT id_str, fetched_at, regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
        FROM tweets WHERE text IS NOT NULL) t, generate_series(1, len(toks)) AS g(i)
  WHERE lower(toks[i]) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s'))
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY fetched_at, idn, i) AS mentions FROM occ
