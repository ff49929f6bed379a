WITH tables AS (
    SELECT make_timestamp(opener_timestamp * 1000000)::DATE AS log_day, source_id, binlog_filename, opener_position,
           gtid, event_schema_name, event_table_name, sum(event_row_count) AS table_rows, min(place) AS first_change
    FROM transaction_changes
    WHERE opener_position IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT *, (sum(table_rows) OVER whole)::BIGINT AS row_count
    FROM tables
    WINDOW whole AS (PARTITION BY source_id, binlog_filename, opener_position)
    QUALIFY row_number() OVER (whole ORDER BY table_rows DESC, first_change) = 1
)
SELECT log_day,
       (row_number() OVER (PARTITION BY log_day ORDER BY row_count DESC, source_id, first_change))::INT AS size_rank,
       source_id, binlog_filename, opener_position AS binlog_position, gtid, row_count,
       event_schema_name, event_table_name
FROM sized
QUALIFY size_rank <= 10
