SELECT source_id, event_schema_name, event_table_name, schema_version,
       len(column_types)::INT AS logged_columns,
       coalesce(column_count, 0) AS catalog_columns,
       len(list_filter(null_bits, lambda logged, n: logged <> declared_nullable[n]))::INT AS nullability_mismatches,
       CASE WHEN catalog_columns = 0 THEN 'no_catalog'
            WHEN catalog_columns > logged_columns THEN 'catalog_wider'
            WHEN catalog_columns < logged_columns THEN 'catalog_narrower'
            WHEN nullability_mismatches > 0 THEN 'nullability' ELSE 'ok' END AS status,
       (SELECT count(*) FROM versioned_changes c
        WHERE c.source_id = v.source_id AND c.schema_version = v.schema_version) AS event_count
FROM versions v LEFT JOIN catalog USING (event_schema_name, event_table_name)
