-- Every archived row with its summed lexicon weight and label.
WITH sc AS (
  SELECT t.id_str, t.fetched_at,
         coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM tweets t)
SELECT id_str, CAST(fetched_at AS TIMESTAMP) AS fetched_at, CAST(score AS BIGINT) AS score,
       CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM sc
