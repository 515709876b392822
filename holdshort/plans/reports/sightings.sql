-- The latest observation per airport, minute and aircraft.
-- uses: enrich_reports
SELECT *, date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM enrich_reports
QUALIFY row_number() OVER (PARTITION BY airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC) = 1
