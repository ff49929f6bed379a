WITH pairs AS (
    SELECT l.set_id AS left_id, r.set_id AS right_id, source_id, make_timestamp(epoch_us(polled_at)) AS polled_at
    FROM valid_reports l JOIN valid_reports r USING (source_id, polled_at)
    WHERE l.set_id <> r.set_id
),
exceeding AS (
    SELECT left_id, right_id
    FROM pairs
    JOIN merged_spans l ON l.set_id = left_id
    ANTI JOIN merged_spans r
      ON r.set_id = right_id AND r.uuid = l.uuid AND r.gno_start <= l.gno_start AND l.gno_end <= r.gno_end
)
SELECT *,
       NOT EXISTS (FROM exceeding e WHERE e.left_id = p.left_id AND e.right_id = p.right_id) AS is_contained,
       NOT EXISTS (FROM exceeding e WHERE least(e.left_id, e.right_id) = least(p.left_id, p.right_id)
                                      AND greatest(e.left_id, e.right_id) = greatest(p.left_id, p.right_id)) AS is_equal
FROM pairs p
