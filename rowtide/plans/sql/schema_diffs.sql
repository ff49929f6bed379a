SELECT source_id, event_schema_name, event_table_name, later.schema_version, earlier.schema_version AS previous_version,
       n::INT AS ordinal_position,
       CASE WHEN n > len(earlier.column_types) THEN 'added' WHEN n > len(later.column_types) THEN 'dropped'
            ELSE 'changed' END AS change_kind,
       earlier.column_types[n] AS old_type, later.column_types[n] AS new_type,
       earlier.column_metas[n] AS old_meta, later.column_metas[n] AS new_meta,
       earlier.null_bits[n] AS old_nullable, later.null_bits[n] AS new_nullable
FROM versions earlier JOIN versions later USING (source_id, event_schema_name, event_table_name),
     generate_series(1, greatest(len(earlier.column_types), len(later.column_types))) ordinals(n)
WHERE later.version_no = earlier.version_no + 1
  AND (old_type, old_meta, old_nullable) IS DISTINCT FROM (new_type, new_meta, new_nullable)
