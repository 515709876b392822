-- The observations at which a flight changes between ground and air.
-- uses: enrich_reports
SELECT seq, ts, icao24, callsign, airport_icao, if(on_ground, 'landing', 'takeoff') AS movement
FROM (SELECT DISTINCT * FROM enrich_reports WHERE callsign IS NOT NULL)
WINDOW flight AS (PARTITION BY icao24, callsign, airport_icao ORDER BY ts, seq)
QUALIFY on_ground <> lag(on_ground) OVER flight AND ts - lag(ts) OVER flight <= INTERVAL 180 SECOND
