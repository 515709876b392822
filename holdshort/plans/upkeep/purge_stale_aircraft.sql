-- The rows of both per-aircraft tables from the last three minutes.
SELECT * FROM (
    SELECT 'inbound' AS target, icao24, airport_icao, callsign, last_seen FROM stored_inbound
    UNION ALL
    SELECT 'holding', icao24, airport_icao, callsign, last_seen FROM stored_holding
)
QUALIFY max(last_seen) OVER () - last_seen <= INTERVAL 3 MINUTE
