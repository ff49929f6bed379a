SELECT v.source_id, event_schema_name, event_table_name, schema_version,
       s.binlog_filename AS ddl_filename, s.binlog_position AS ddl_position, sql_text
FROM versions v
LEFT JOIN (FROM controls WHERE type_code = 2 AND sql_text ILIKE '%alter table%') s
  ON s.source_id = v.source_id AND s.place > v.previous_map AND s.place < v.place
 AND (contains(sql_text, '`' || event_schema_name || '`.`' || event_table_name || '`')
      OR default_schema = event_schema_name AND contains(sql_text, '`' || event_table_name || '`'))
WHERE version_no > 1
QUALIFY row_number() OVER (PARTITION BY v.source_id, schema_version ORDER BY s.place DESC) = 1
