-- Per hourly batch of partition 0: records, kept at capacity 50 and dropped.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log WHERE "partition" = 0),
b AS (SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS batch_start, count(*) AS records FROM r GROUP BY 1)
SELECT batch_start, records, least(records, 50) AS kept, records - least(records, 50) AS dropped FROM b
