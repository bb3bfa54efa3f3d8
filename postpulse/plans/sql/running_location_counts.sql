-- The location changelog replayed in arrival order.
SELECT "user".location AS location,
       row_number() OVER (PARTITION BY "user".location ORDER BY fetched_at, TRY_CAST(id_str AS DECIMAL(38,0))) AS post_count
FROM tweets WHERE "user".location <> ''
