SELECT source_id, event_schema_name, event_table_name, schema_version, version_no,
       lag(schema_version) OVER (PARTITION BY source_id, event_schema_name, event_table_name ORDER BY place)
           AS previous_version,
       binlog_timestamp, len(column_types)::INT AS column_count
FROM versions
