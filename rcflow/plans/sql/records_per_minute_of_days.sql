-- Distinct records per minute over the whole UTC days the log covers, idle minutes as 0.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts FROM change_log),
span AS (SELECT date_trunc('day', min(ts)) AS lo, date_trunc('day', max(ts)) + INTERVAL 1 DAY AS hi FROM r),
grid AS (SELECT unnest(generate_series(lo, hi - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute_start FROM span),
c AS (SELECT date_trunc('minute', ts) AS minute_start, count(*) AS n FROM r GROUP BY 1)
SELECT g.minute_start, CAST(coalesce(c.n, 0) AS BIGINT) AS records
FROM grid g LEFT JOIN c USING (minute_start)
