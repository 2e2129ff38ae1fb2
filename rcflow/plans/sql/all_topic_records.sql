-- Every distinct record of every topic, columns as stored.
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp" FROM change_log
