SELECT source_id, event_schema_name, event_table_name, schema_version, version_no,
       binlog_filename AS from_filename, binlog_position AS from_position,
       lead(binlog_filename) OVER (PARTITION BY source_id, event_schema_name, event_table_name ORDER BY place)
           AS to_filename,
       next_place[2] AS to_position,
       coalesce(events, 0) AS event_count, coalesce(changed_rows, 0)::BIGINT AS row_count
FROM versions
LEFT JOIN (
    SELECT source_id, schema_version, count(*) AS events, sum(event_row_count) AS changed_rows
    FROM versioned_changes
    GROUP BY ALL
) USING (source_id, schema_version)
