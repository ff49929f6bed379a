WITH unexecuted AS (
    SELECT r.set_id, o.*
    FROM valid_reports r
    JOIN controls o ON o.source_id = r.source_id AND o.type_code = 33
    ANTI JOIN merged_spans s ON s.set_id = r.set_id AND s.uuid = o.uuid AND o.gno BETWEEN s.gno_start AND s.gno_end
    QUALIFY row_number() OVER (PARTITION BY r.set_id ORDER BY o.place) = 1
)
SELECT set_id, r.source_id, replica_id, gtid AS next_gtid,
       binlog_filename AS resume_filename, start_position AS resume_position,
       greatest(0, epoch_us(polled_at) // 1000000 - binlog_timestamp) AS delay_seconds
FROM valid_reports r LEFT JOIN unexecuted USING (set_id)
