-- The newest window's rows with their airports.
-- uses: message_metrics
SELECT * FROM message_metrics JOIN airports ON icao_code = airport_icao
WHERE window_start = (SELECT max(window_start) FROM message_metrics)
