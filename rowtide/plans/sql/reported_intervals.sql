SELECT set_id, entry_ix::INT AS entry_ix, interval_ix::INT AS interval_ix, uuid, gno_start, gno_end
FROM report_spans SEMI JOIN valid_reports USING (set_id)
