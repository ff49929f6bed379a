WITH logged AS (
    SELECT *, column_types[n] AS code, column_metas[n] AS meta, meta // 256 AS high, meta % 256 AS low,
           code = 254 AND high > 0 AS is_packed, xor(high & 48, 48) AS extension
    FROM versions, generate_series(1, len(column_types)) ordinals(n)
)
SELECT source_id, event_schema_name, event_table_name, schema_version, n::INT AS ordinal_position, code AS logged_type,
       if(is_packed AND (extension > 0 OR high IN (247, 248)), high | 48, code) AS real_type,
       CASE WHEN is_packed THEN low + 16 * extension WHEN code IN (15, 253, 254) THEN meta END AS byte_length,
       CASE WHEN code = 246 THEN low WHEN code = 16 THEN high * 8 + low WHEN code IN (17, 18, 19) THEN meta END
           AS type_precision,
       if(code = 246, high, NULL) AS type_scale,
       null_bits[n] AS is_nullable
FROM logged
