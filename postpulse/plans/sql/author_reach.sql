-- Per author: rows, distinct posts, likes and reposts (null read as 0), and share of all rows.
SELECT "user".screen_name AS screen_name, count(*) AS "rows", count(DISTINCT id_str) AS posts,
       sum(coalesce(favorite_count, 0)) AS likes, sum(coalesce(retweet_count, 0)) AS reposts,
       round(count(*) / (SELECT count(*) FROM tweets), 6) AS row_share
FROM tweets GROUP BY 1
