-- Per topic: partitions with records, records, largest partition and its share.
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
p AS (SELECT topic, "partition", count(*) AS n FROM r GROUP BY 1, 2)
SELECT topic, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS records, max(n) AS max_partition_records,
       max(n) / sum(n) AS max_share
FROM p GROUP BY 1
