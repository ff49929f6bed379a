WITH closed AS (SELECT *, if(next_control.type_code IN (2, 16), next_control, NULL) AS closer FROM transactions),
contents AS (
    SELECT source_id, binlog_filename, opener_position AS binlog_position,
           count(*) AS events, sum(event_row_count) AS changed_rows,
           count(DISTINCT (event_schema_name, event_table_name)) AS changed_tables,
           max(place[2]) AS last_position, min(binlog_timestamp) AS earliest, max(binlog_timestamp) AS latest
    FROM transaction_changes
    GROUP BY source_id, binlog_filename, opener_position
)
SELECT source_id, binlog_filename, binlog_position, gtid,
       CASE closer.type_code WHEN 16 THEN 'committed' WHEN 2 THEN 'statement' ELSE 'open' END AS status,
       closer.xid AS xid,
       coalesce(events, 0) AS event_count,
       coalesce(changed_rows, 0)::BIGINT AS row_count,
       coalesce(changed_tables, 0) AS table_count,
       greatest(binlog_position, last_position, closer.binlog_position) - start_position AS byte_count,
       greatest(binlog_timestamp, latest, closer.binlog_timestamp)
           - least(binlog_timestamp, earliest, closer.binlog_timestamp) AS duration_seconds
FROM closed LEFT JOIN contents USING (source_id, binlog_filename, binlog_position)
