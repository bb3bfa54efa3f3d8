-- The six largest rows of the full location changelog, ties by location.
WITH log AS (
  SELECT "user".location AS location,
         row_number() OVER (PARTITION BY "user".location ORDER BY fetched_at, TRY_CAST(id_str AS DECIMAL(38,0))) AS post_count
  FROM tweets WHERE "user".location <> '')
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, location) AS INTEGER) AS rank, location, post_count
FROM log QUALIFY rank <= 6
