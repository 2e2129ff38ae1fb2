-- Every distinct record with the hour its timestamp falls in (UTC).
SELECT DISTINCT topic, "partition", "offset", date_trunc('hour', timezone('UTC', "timestamp")) AS batch_start
FROM change_log
