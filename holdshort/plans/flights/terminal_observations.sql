-- Each observation of the feed from around the airports, once.
-- uses: terminal_flat_reports as flat_reports, enrich_reports
SELECT DISTINCT * FROM enrich_reports
