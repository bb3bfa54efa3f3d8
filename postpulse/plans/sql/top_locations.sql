-- The six busiest exact author locations, ties by location.
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, location) AS INTEGER) AS rank, location, post_count
FROM (SELECT "user".location AS location, count(*) AS post_count
      FROM tweets WHERE "user".location <> '' GROUP BY 1) c
QUALIFY rank <= 6
