-- Records passing a separate 60 s gate per topic, armed at the start of the log's first UTC day.
WITH RECURSIVE r AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS t FROM change_log),
o AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY t, "partition", "offset") AS rn FROM r),
armed AS (SELECT epoch_us(date_trunc('day', timezone('UTC', min("timestamp")))) // 1000 AS start_ms FROM change_log),
walk(topic, rn, last, emit) AS (
  SELECT DISTINCT o.topic, CAST(0 AS BIGINT), armed.start_ms, false FROM o, armed
  UNION ALL
  SELECT o.topic, o.rn, CASE WHEN o.t - w.last >= 60000 THEN o.t ELSE w.last END, o.t - w.last >= 60000
  FROM walk w JOIN o ON o.topic = w.topic AND o.rn = w.rn + 1
)
SELECT o.topic, o.t AS time, o."offset", o."partition" FROM walk w JOIN o USING (topic, rn) WHERE w.emit
