WITH latest AS (
    FROM valid_reports
    QUALIFY row_number() OVER (PARTITION BY source_id, replica_id ORDER BY polled_at DESC, set_id DESC) = 1
)
SELECT replica_id, source_id, binlog_filename, binlog_position, set_id, gtid, event_type
FROM latest r
JOIN transaction_changes c USING (source_id)
ANTI JOIN merged_spans s ON s.set_id = r.set_id AND s.uuid = c.uuid AND c.gno BETWEEN s.gno_start AND s.gno_end
