-- One row per post id: its latest fetch (ties: more likes, more reposts, then text).
SELECT id_str, created_at, id, text, "user", entities, retweet_count, favorite_count, lang,
       CAST(fetched_at AS TIMESTAMP) AS fetched_at
FROM tweets
QUALIFY row_number() OVER (PARTITION BY id_str
          ORDER BY fetched_at DESC, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST, text,
                   created_at NULLS LAST, lang NULLS LAST) = 1
