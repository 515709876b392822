-- The latest observation within 30 km per airport, five-minute window and aircraft.
-- uses: classified_reports
SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM classified_reports
WHERE km <= 30
QUALIFY row_number() OVER (PARTITION BY airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC) = 1
