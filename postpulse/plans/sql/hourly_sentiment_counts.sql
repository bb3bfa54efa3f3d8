-- Rows per UTC hour of creation and lexicon label, for rows with a readable creation time.
WITH t AS (
  SELECT text, coalesce(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'),
                        try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z'),
                        try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f%z')) AS c
  FROM tweets),
sc AS (
  SELECT date_trunc('hour', c) AS window_start,
         coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM t WHERE c IS NOT NULL)
SELECT CAST(window_start AS TIMESTAMP) AS window_start,
       CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
       count(*) AS post_count
FROM sc GROUP BY 1, 2
