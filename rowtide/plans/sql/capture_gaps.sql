WITH seen AS (
    SELECT source_id, uuid, gno,
           arg_min(binlog_filename, place) AS resume_filename, arg_min(start_position, place) AS resume_position,
           lead(gno) OVER (PARTITION BY source_id, uuid ORDER BY gno) AS next_gno
    FROM controls
    WHERE type_code = 33 AND gno IS NOT NULL
    GROUP BY source_id, uuid, gno
)
SELECT source_id, uuid, gno + 1 AS gno_start, next_gno - 1 AS gno_end, next_gno - 1 - gno AS missing_count,
       resume_filename, resume_position
FROM seen
WHERE next_gno - 1 > gno
