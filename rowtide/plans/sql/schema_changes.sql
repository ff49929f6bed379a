SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY place) AS id,
       event_schema_name, event_table_name, schema_version, binlog_timestamp,
       to_json(column_types)::VARCHAR AS column_types,
       to_json(column_metas)::VARCHAR AS column_meta,
       to_json(null_bits)::VARCHAR AS null_bits,
       table_info,
       make_timestamp(epoch_us(inserted_at)) AS created_at
FROM versions LEFT JOIN catalog USING (event_schema_name, event_table_name)
