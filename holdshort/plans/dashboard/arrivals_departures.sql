-- The latest arrivals and departures in alphabetical order.
-- uses: latest_metrics
SELECT (row_number() OVER (ORDER BY name COLLATE en, airport_icao))::INT AS row_no, name AS airport,
    arrivals, departures
FROM latest_metrics
