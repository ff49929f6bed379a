WITH days AS (
    SELECT source_id, make_timestamp(epoch_us(inserted_at))::DATE AS load_day, count(*) AS delivered_rows
    FROM row_events
    GROUP BY ALL
),
loaded AS (
    SELECT days.*, place, binlog_filename, staged_at::DATE = load_day AS is_new,
           max(if(is_new, NULL, place)) OVER (PARTITION BY source_id, load_day) AS head_before
    FROM days JOIN changes USING (source_id)
    WHERE staged_at::DATE <= load_day
)
SELECT source_id, load_day, delivered_rows,
       count(*) FILTER (is_new) AS new_events,
       count(*) FILTER (is_new AND place < head_before) AS late_events,
       count(*) AS total_events,
       arg_max(binlog_filename, place) AS head_filename,
       max(place)[2] AS head_position
FROM loaded
GROUP BY ALL
