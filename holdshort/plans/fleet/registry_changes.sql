-- The aircraft on which the register and the lookup table differ.
-- uses: register_aircraft
SELECT coalesce(o.icao24, n.icao24) AS icao24,
    CASE WHEN o.icao24 IS NULL THEN 'added' WHEN n.icao24 IS NULL THEN 'missing' ELSE 'changed' END AS change,
    o.typecode AS old_typecode, n.typecode AS new_typecode, o.operatoricao AS old_operatoricao,
    n.operatoricao AS new_operatoricao, o.built AS old_built, n.built AS new_built
FROM aircraft_metadata o FULL JOIN register_aircraft n ON o.icao24 = n.icao24
WHERE (o.icao24, o.typecode, o.operatoricao, o.built) IS DISTINCT FROM (n.icao24, n.typecode, n.operatoricao, n.built)
