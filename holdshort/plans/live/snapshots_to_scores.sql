-- The four tables per window, filled from the landed snapshots.
-- uses: snapshot_messages as flat_reports, resume_after_stop
SELECT m.*, history_rows, inbound_rows, holding_rows, holding_minutes
FROM message_metrics m JOIN resume_after_stop USING (airport_icao, window_start)
