-- The metrics table that the messages fill.
-- uses: stream_enrich_messages, airport_window_metrics
SELECT * FROM airport_window_metrics
