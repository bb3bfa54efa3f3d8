-- Rows per exact non-empty author location.
SELECT "user".location AS location, count(*) AS post_count
FROM tweets WHERE "user".location <> '' GROUP BY 1
