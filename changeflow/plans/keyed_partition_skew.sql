-- Distinct messages per (partition, key) and their share of the partition.
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key FROM keyed_messages),
c AS (SELECT partition, key, count(*) AS messages FROM m GROUP BY partition, key)
SELECT partition, key, messages,
       CAST(messages AS DOUBLE) / sum(messages) OVER (PARTITION BY partition) AS share
FROM c
