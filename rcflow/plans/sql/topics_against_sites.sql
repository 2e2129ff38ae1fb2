-- Topics and site names: in the site list, record count, closed and private flags.
WITH t AS (SELECT topic AS name, count(*) AS records
           FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_log) GROUP BY 1)
SELECT coalesce(t.name, s.dbname) AS name, s.dbname IS NOT NULL AS in_sites,
       CAST(coalesce(t.records, 0) AS BIGINT) AS records, s.closed, s.private
FROM t FULL OUTER JOIN sites s ON t.name = s.dbname
