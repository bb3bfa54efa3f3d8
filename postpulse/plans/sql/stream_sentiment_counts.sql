-- Final live counts: archived rows per lexicon label that occurs.
WITH sc AS (
  SELECT coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM tweets t)
SELECT CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
       count(*) AS post_count
FROM sc GROUP BY 1
