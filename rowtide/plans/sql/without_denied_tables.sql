SELECT source_id, binlog_filename, binlog_position, type_code, event_schema_name, event_table_name
FROM (FROM changes UNION ALL BY NAME SELECT *, 19 AS type_code FROM maps UNION ALL BY NAME FROM controls)
WHERE event_schema_name IS NULL
   OR (event_schema_name NOT IN ('dba', 'sre', 'tmp', 'temp')
       AND event_table_name <> 'QRTZ_LOCKS'
       AND event_schema_name || '.' || event_table_name NOT IN ('crm.payments', 'shop.*', 'shop.daily.totals'))
