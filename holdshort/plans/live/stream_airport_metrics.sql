-- The stored metrics with the messages' windows upserted.
-- uses: message_metrics
SELECT * FROM message_metrics
UNION ALL
SELECT * FROM stored_metrics ANTI JOIN message_metrics USING (airport_icao, window_start)
