-- The latest observation per airport, aircraft and five-minute window; one window starts every minute.
-- uses: stream_enrich_messages
SELECT *, date_trunc('minute', ts) - to_minutes(back) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM (SELECT *, unnest(range(5)) AS back FROM stream_enrich_messages)
QUALIFY row_number() OVER (PARTITION BY airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC) = 1
