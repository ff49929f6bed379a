SELECT source_id, binlog_filename, binlog_position, event_schema_name, event_table_name, event_type, gtid,
       next_control.xid AS xid,
       next_control.binlog_position AS commit_position,
       next_control.binlog_timestamp AS commit_timestamp,
       row_number() OVER (whole ORDER BY place) AS event_no,
       count(*) OVER whole AS event_total
FROM transaction_changes
WHERE next_control.type_code = 16
WINDOW whole AS (PARTITION BY source_id, binlog_filename, opener_position)
