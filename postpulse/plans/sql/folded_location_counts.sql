-- Rows per location folded by NFC, lower case and collapsed whitespace.
WITH f AS (
  SELECT "user".location AS raw,
         array_to_string(regexp_extract_all(lower(nfc_normalize("user".location)), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), ' ') AS location_key
  FROM tweets WHERE "user".location IS NOT NULL)
SELECT location_key, count(*) AS post_count, count(DISTINCT raw) AS variants
FROM f WHERE location_key <> '' GROUP BY location_key
