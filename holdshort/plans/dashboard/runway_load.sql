-- The latest runway loads above zero, highest first.
-- uses: latest_metrics
SELECT (row_number() OVER (ORDER BY runway_load DESC, airport_icao))::INT AS row_no, name AS airport, runway_load,
    CASE WHEN runway_load >= 10 THEN 'red' WHEN runway_load >= 5 THEN 'yellow' ELSE 'green' END AS band
FROM latest_metrics
WHERE runway_load > 0
