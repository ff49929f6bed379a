SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place) AS id, source_id, binlog_filename, binlog_position
FROM run_changes
