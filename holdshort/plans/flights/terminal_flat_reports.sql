-- The feed from around the airports with its location flattened.
SELECT * EXCLUDE (location), location.lat AS latitude, location.lon AS longitude
FROM terminal_reports
