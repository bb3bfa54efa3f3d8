-- Lexicon labels of posts against the label that most annotators gave them.
WITH votes AS (
  SELECT id_str, label, count(*) AS n
  FROM (SELECT id_str, upper(trim(sentiment)[1]) || lower(trim(sentiment)[2:]) AS label FROM post_labels)
  WHERE label IN ('Positive', 'Neutral', 'Negative') GROUP BY ALL),
human AS (SELECT id_str, arg_max(label, n) AS human FROM votes GROUP BY id_str
          HAVING count(*) = 1 OR max(n) > list_reverse_sort(list(n))[2]),
latest AS (
  SELECT id_str, text FROM tweets
  QUALIFY row_number() OVER (PARTITION BY id_str
            ORDER BY fetched_at DESC, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST, text) = 1),
judged AS (
  SELECT human, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS label
  FROM (SELECT human, coalesce((SELECT sum(l.weight) FROM unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS u(word)
                                JOIN lexicon l ON l.word = u.word), 0) AS score
        FROM human JOIN latest USING (id_str))),
counts AS (
  SELECT s.sentiment, count(*) FILTER (human = s.sentiment) AS labelled, count(*) FILTER (label = s.sentiment) AS predicted,
         count(*) FILTER (human = s.sentiment AND label = s.sentiment) AS correct
  FROM (VALUES ('Positive'), ('Neutral'), ('Negative')) AS s(sentiment) LEFT JOIN judged ON true GROUP BY ALL)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(labelled, 0) AS recall,
       2 * correct / nullif(labelled + predicted, 0) AS f1
FROM counts
