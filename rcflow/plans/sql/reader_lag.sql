-- Per reader and topic partition: latest committed offset, log end offset and lag.
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM consumer_offsets GROUP BY 1, 2, 3),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed, CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       CAST(coalesce(e.end_offset, 0) AS BIGINT) - c.committed AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
