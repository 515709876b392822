-- Per airport, how many aircraft the lookup table knows or nearly knows.
-- uses: enrich_reports
WITH seen AS (
    SELECT DISTINCT airport_icao, icao24, icao24 IN (
        SELECT lower(regexp_replace(icao24, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FROM aircraft_metadata
    ) AS similar_key
    FROM enrich_reports
)
SELECT airport_icao, count(*) AS aircraft, count(m.icao24) AS "matched",
    count(*) FILTER (m.icao24 IS NULL AND similar_key) AS fixable,
    count(*) FILTER (m.icao24 IS NULL AND NOT similar_key) AS unmatched,
    count(typecode) AS with_type, count(operatoricao) AS with_operator
FROM seen LEFT JOIN aircraft_metadata m ON m.icao24 = seen.icao24
GROUP BY airport_icao
