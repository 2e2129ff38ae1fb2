-- Records passing one 60 s gate for all topics, armed at the start of the log's first UTC day.
WITH RECURSIVE r AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS t FROM change_log),
o AS (SELECT *, row_number() OVER (ORDER BY t, topic, "partition", "offset") AS rn FROM r),
armed AS (SELECT epoch_us(date_trunc('day', timezone('UTC', min("timestamp")))) // 1000 AS start_ms FROM change_log),
walk(rn, last, emit) AS (
  SELECT CAST(0 AS BIGINT), start_ms, false FROM armed
  UNION ALL
  SELECT o.rn, CASE WHEN o.t - w.last >= 60000 THEN o.t ELSE w.last END, o.t - w.last >= 60000
  FROM walk w JOIN o ON o.rn = w.rn + 1
)
SELECT o.t AS time, o."offset", o.topic FROM walk w JOIN o USING (rn) WHERE w.emit
