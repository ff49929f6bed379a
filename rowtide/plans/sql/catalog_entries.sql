SELECT event_schema_name, event_table_name, column_count,
       to_json(coalesce(list(column_name ORDER BY ordinal_position) FILTER (column_key = 'PRI'), []))::VARCHAR
           AS primary_key,
       table_info
FROM catalog JOIN table_columns USING (event_schema_name, event_table_name)
GROUP BY ALL
