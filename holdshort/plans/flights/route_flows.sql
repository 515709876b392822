-- Traffic per ordered pair of different airports.
-- uses: flight_legs
SELECT origin, destination, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
    median((epoch_us(end_ts) - epoch_us(start_ts)) / 6e7) AS median_minutes,
    (SELECT count(*) FROM flight_legs b WHERE b.origin = a.destination AND b.destination = a.origin) AS return_flights
FROM flight_legs a
WHERE origin <> destination
GROUP BY origin, destination
