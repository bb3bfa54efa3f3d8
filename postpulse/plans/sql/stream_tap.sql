-- Every record of the topic, unchanged.
SELECT key, value, topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp" FROM topic_records
