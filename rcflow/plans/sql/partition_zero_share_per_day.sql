-- Per UTC day: records, records in partition 0 and their share.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE "partition" = 0) AS partition0_records,
       count(*) FILTER (WHERE "partition" = 0) / count(*) AS share
FROM r GROUP BY 1
