-- Current user table from the snapshot and every later binlog change of
-- shopdb.user_info: last record per id wins, removals drop the id.
WITH pos AS (SELECT max(snapshot_seq) AS p FROM user_info_snapshot),
ev AS (
  SELECT seq, op, before, after, arrived_at,
         row_number() OVER (PARTITION BY seq ORDER BY arrived_at, topic, op, ts_ms, before, after) AS rn
  FROM binlog_events, pos
  WHERE len(string_split(topic, '.')) >= 3
    AND string_split(topic, '.')[2] = 'shopdb' AND string_split(topic, '.')[3] = 'user_info'
    AND seq > pos.p
),
img AS (
  SELECT seq, op,
         CASE WHEN json_valid(before) AND json_type(before) = 'OBJECT' THEN before END AS b,
         CASE WHEN json_valid(after) AND json_type(after) = 'OBJECT' THEN after END AS a
  FROM ev WHERE rn = 1
),
recs AS (
  SELECT id, snapshot_seq AS seq, false AS del, login_name, nick_name, passwd, name, phone_num, email,
         head_img, user_level, birthday, gender, create_time, operate_time, status
  FROM user_info_snapshot
  UNION ALL
  SELECT a->>'$.id', seq, false, a->>'$.login_name', a->>'$.nick_name', a->>'$.passwd', a->>'$.name',
         a->>'$.phone_num', a->>'$.email', a->>'$.head_img', a->>'$.user_level', a->>'$.birthday',
         a->>'$.gender', a->>'$.create_time', a->>'$.operate_time', a->>'$.status'
  FROM img WHERE op IN ('r', 'c', 'u') AND a->>'$.id' IS NOT NULL
  UNION ALL
  SELECT b->>'$.id', seq, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM img
  WHERE b->>'$.id' IS NOT NULL
    AND (op = 'd' OR (op = 'u' AND (a->>'$.id') IS DISTINCT FROM (b->>'$.id')))
)
SELECT id, login_name, nick_name, passwd, name, phone_num, email, head_img, user_level, birthday, gender,
       create_time, operate_time, status
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM recs) t
WHERE rn = 1 AND NOT del
