-- The observations in the messages.
-- uses: parse_state_messages as flat_reports, enrich_reports
SELECT * FROM enrich_reports
