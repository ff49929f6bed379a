-- Each staged event once; `place` compares in log order.
WITH changes AS (
    SELECT *,
           [string_split(binlog_filename, '.')[-1]::BIGINT, binlog_position] AS place,
           json_array_length(event_rows)::INT AS event_row_count,
           CASE WHEN type_code IN (23, 30) THEN 'INSERT' WHEN type_code IN (24, 31) THEN 'UPDATE'
                ELSE 'DELETE' END AS event_type,
           make_timestamp(binlog_timestamp * 1000000) AS logged_at,
           make_timestamp(epoch_us(inserted_at)) AS staged_at
    FROM row_events
    QUALIFY row_number() OVER (PARTITION BY source_id, binlog_filename, binlog_position ORDER BY inserted_at) = 1
),
maps AS (
    SELECT *,
           [string_split(binlog_filename, '.')[-1]::BIGINT, binlog_position] AS place,
           concat_ws(' ', column_types::VARCHAR, column_metas::VARCHAR, null_bits::VARCHAR) AS layout
    FROM table_maps
    QUALIFY row_number() OVER (PARTITION BY source_id, binlog_filename, binlog_position ORDER BY inserted_at) = 1
),
controls AS (
    SELECT *,
           [string_split(binlog_filename, '.')[-1]::BIGINT, binlog_position] AS place,
           split_part(gtid, ':', 1) AS uuid,
           try_cast(split_part(gtid, ':', 2) AS BIGINT) AS gno
    FROM control_events
    QUALIFY row_number() OVER (PARTITION BY source_id, binlog_filename, binlog_position ORDER BY inserted_at) = 1
),

-- The maps that open a schema version, and the changes made under each.
versions AS (
    SELECT *,
           binlog_filename || '.' || binlog_position AS schema_version,
           (row_number() OVER history)::INT AS version_no,
           lead(place) OVER history AS next_place
    FROM (
        SELECT *, lag(place) OVER history AS previous_map
        FROM maps
        WINDOW history AS (PARTITION BY source_id, event_schema_name, event_table_name ORDER BY place)
        QUALIFY layout IS DISTINCT FROM lag(layout) OVER history
    )
    WINDOW history AS (PARTITION BY source_id, event_schema_name, event_table_name ORDER BY place)
),
versioned_changes AS (
    SELECT c.*, v.schema_version
    FROM changes c
    LEFT JOIN versions v
      ON v.source_id = c.source_id
     AND v.event_schema_name = c.event_schema_name AND v.event_table_name = c.event_table_name
     AND v.place < c.place AND coalesce(c.place < v.next_place, true)
),

catalog AS (
    SELECT event_schema_name, event_table_name,
           count(*)::INT AS column_count,
           list(is_nullable = 'YES' ORDER BY ordinal_position) AS declared_nullable,
           to_json(list(struct_pack(column_name, column_type, is_nullable, column_key, column_default, column_extra,
                                    ordinal_position) ORDER BY ordinal_position))::VARCHAR AS table_info
    FROM table_columns
    GROUP BY ALL
),

-- Each opener with the control event that follows it in its file, and each change with its opener.
transactions AS (
    SELECT *, lead(struct_pack(type_code, xid, binlog_position, binlog_timestamp)) OVER in_file AS next_control
    FROM controls
    WINDOW in_file AS (PARTITION BY source_id, binlog_filename ORDER BY place)
    QUALIFY type_code IN (33, 34)
),
transaction_changes AS (
    SELECT c.*, t.binlog_position AS opener_position, t.binlog_timestamp AS opener_timestamp, t.gtid, t.uuid, t.gno,
           t.next_control
    FROM changes c
    LEFT JOIN transactions t
      ON t.source_id = c.source_id AND t.binlog_filename = c.binlog_filename AND t.binlog_position < c.binlog_position
     AND coalesce(c.binlog_position < t.next_control.binlog_position, true)
),

-- The runs whose range is well formed, with each change in that range.
run_changes AS (
    SELECT r.run_id, r.gtid_set, c.*
    FROM capture_runs r
    JOIN changes c USING (source_id)
    WHERE regexp_full_match(coalesce(from_file, ''), '([^:]*\.\d+)?')
      AND regexp_full_match(coalesce(stop_at, ''), '([^:]*\.\d+(:\d+)?)?')
      AND (coalesce(from_file, '') = '' OR [place[1], start_position] >= [
              try_cast(string_split(from_file, '.')[-1] AS HUGEINT), coalesce(from_position, 0)])
      AND (coalesce(stop_at, '') = '' OR [place[1], start_position] < [
              try_cast(string_split(split_part(stop_at, ':', 1), '.')[-1] AS HUGEINT),
              coalesce(try_cast(split_part(stop_at, ':', 2) AS HUGEINT), 0)])
),

-- The intervals of the valid GTID reports, as written and merged.
report_spans AS (
    SELECT set_id, entry_ix, interval_ix, lower(entry[:36]) AS uuid,
           try_cast(string_split(span, '-')[1] AS BIGINT) AS gno_start,
           try_cast(string_split(span, '-')[-1] AS BIGINT) AS gno_end,
           regexp_full_match(entry, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(:\d+(-\d+)?)+')
               AND coalesce(gno_start <= gno_end, false) AS is_well_formed
    FROM gtid_reports,
         unnest(regexp_extract_all(replace(gtid_set, chr(10), ''), '[^,]+')) WITH ORDINALITY e(entry, entry_ix),
         unnest(string_split(entry[38:], ':')) WITH ORDINALITY s(span, interval_ix)
),
valid_reports AS (
    SELECT * FROM gtid_reports
    WHERE gtid_set IS NOT NULL AND set_id NOT IN (SELECT set_id FROM report_spans WHERE NOT is_well_formed)
),
merged_spans AS (
    SELECT set_id, uuid, min(gno_start) AS gno_start, max(gno_end) AS gno_end
    FROM (
        SELECT *, count_if(is_apart) OVER (PARTITION BY set_id, uuid ORDER BY gno_start) AS island
        FROM (
            SELECT *, coalesce(gno_start - 1 > max(gno_end) OVER earlier, true) AS is_apart
            FROM report_spans SEMI JOIN valid_reports USING (set_id)
            WINDOW earlier AS (
                PARTITION BY set_id, uuid ORDER BY gno_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
    )
    GROUP BY set_id, uuid, island
)
