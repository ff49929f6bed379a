WITH covered AS (
    SELECT c.source_id, c.place, c.binlog_filename, count(r.run_id) AS run_count
    FROM changes c
    LEFT JOIN run_changes r ON r.source_id = c.source_id AND r.place = c.place AND coalesce(r.gtid_set, '') = ''
    GROUP BY ALL
),
stretches AS (
    SELECT *,
           row_number() OVER (PARTITION BY source_id ORDER BY place)
               - row_number() OVER (PARTITION BY source_id, run_count ORDER BY place) AS stretch
    FROM covered
)
SELECT source_id,
       arg_min(binlog_filename, place) AS first_filename, min(place)[2] AS first_position,
       arg_max(binlog_filename, place) AS last_filename, max(place)[2] AS last_position,
       run_count, count(*) AS event_count
FROM stretches
GROUP BY source_id, run_count, stretch
