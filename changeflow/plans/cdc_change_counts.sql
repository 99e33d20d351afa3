-- Distinct changes and delivered rows per database, table, operation and UTC commit hour.
WITH b AS (
  SELECT seq, op, string_split(topic, '.')[2] AS database, string_split(topic, '.')[3] AS "table",
         make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour
  FROM binlog_events WHERE len(string_split(topic, '.')) >= 3
)
SELECT database, "table", op, hour, count(DISTINCT seq) AS changes, count(*) AS rows
FROM b GROUP BY database, "table", op, hour
