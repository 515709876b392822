-- The five operators with most points per airport.
-- uses: sightings
WITH totals AS (
    SELECT airport_icao, operatoricao, count(DISTINCT icao24) AS aircraft,
        sum(2 * is_inbound::INT + 1.5 * is_outbound::INT + 2.5 * is_holding::INT + runway_load + 0.5)::DOUBLE AS points
    FROM sightings LEFT JOIN aircraft_metadata USING (icao24)
    GROUP BY ALL
)
SELECT airport_icao,
    (row_number() OVER (PARTITION BY airport_icao ORDER BY points DESC, operatoricao NULLS LAST))::INT AS place,
    operatoricao AS operator, points, aircraft, points / sum(points) OVER (PARTITION BY airport_icao) AS share
FROM totals
QUALIFY place <= 5
