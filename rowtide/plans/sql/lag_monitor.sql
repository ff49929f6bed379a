SELECT source_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS period_start,
       count(*) AS event_count, sum(event_row_count)::BIGINT AS row_count,
       min(epoch_us(staged_at) - epoch_us(logged_at)) AS min_lag,
       max(epoch_us(staged_at) - epoch_us(logged_at)) AS max_lag
FROM changes
GROUP BY ALL
