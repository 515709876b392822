-- The metrics of a job that joins an hour into the feed.
-- uses: later_messages as flat_reports, airport_window_metrics
SELECT * FROM airport_window_metrics
