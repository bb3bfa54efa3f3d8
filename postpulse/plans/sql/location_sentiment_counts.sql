-- Positive, neutral and negative rows per exact non-empty author location.
WITH sc AS (
  SELECT t."user".location AS location,
         coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM tweets t WHERE t."user".location <> '')
SELECT location, count_if(score > 0) AS positive, count_if(score = 0) AS neutral, count_if(score < 0) AS negative
FROM sc GROUP BY location
