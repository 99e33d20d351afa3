-- Seqs delivered more than once: copies, distinct arrivals, whether all copies
-- agree on content, and the spread of their arrivals in seconds.
SELECT seq,
       count(*) AS copies,
       count(DISTINCT arrived_at) AS distinct_arrivals,
       count(DISTINCT (topic, op, ts_ms, before, after)) = 1 AS same_content,
       CAST(epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) AS DOUBLE) / 1e6 AS max_delay_s
FROM binlog_events
GROUP BY seq
HAVING count(*) > 1
