SELECT source_id, event_schema_name, event_table_name, schema_version, count(*)::INT AS column_count,
       '{' || string_agg('"COLUMN_' || ordinal_position || '":' || to_json(column_name), ',' ORDER BY ordinal_position)
           || '}' AS column_name_map
FROM versions JOIN table_columns USING (event_schema_name, event_table_name)
GROUP BY ALL
