-- Positive, neutral and negative rows over the whole archive.
WITH sc AS (
  SELECT coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM tweets t)
SELECT count_if(score > 0) AS positive, count_if(score = 0) AS neutral, count_if(score < 0) AS negative FROM sc
