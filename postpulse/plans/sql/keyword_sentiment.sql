-- Mentions of each keyword in positive, neutral and negative archived rows (lexicon labels).
WITH sc AS (
  SELECT t.text,
         coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(t.text), '[\p{L}\p{N}_]+')) AS u(word)
                   JOIN lexicon l ON l.word = u.word), 0) AS score
  FROM tweets t WHERE t.text IS NOT NULL),
k AS (
  SELECT score, unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS keyword
  FROM sc)
SELECT keyword, count_if(score > 0) AS positive, count_if(score = 0) AS neutral, count_if(score < 0) AS negative
FROM k WHERE lower(keyword) NOT IN ('a','and','as','at','i','in','is','of','on','the','this','to','who','who''s')
GROUP BY keyword
