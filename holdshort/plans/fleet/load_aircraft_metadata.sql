-- The lookup table with the register's new aircraft added.
-- uses: register_aircraft
SELECT *, false AS is_new FROM aircraft_metadata
UNION ALL
SELECT *, true FROM register_aircraft ANTI JOIN aircraft_metadata USING (icao24)
