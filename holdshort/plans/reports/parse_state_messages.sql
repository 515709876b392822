-- The ten fields of every payload that is a strict JSON object with well-typed known fields.
WITH objects AS (
    SELECT seq, ts, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM state_vectors
    WHERE NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
)
SELECT seq, ts, body ->> 'id' AS id, body ->> 'callsign' AS callsign,
    TRY_CAST(body ->> 'latitude' AS DOUBLE) AS latitude,
    TRY_CAST(body ->> 'longitude' AS DOUBLE) AS longitude,
    TRY_CAST(body ->> 'barometricAltitude' AS DOUBLE) AS barometric_altitude,
    TRY_CAST(body ->> 'geometricAltitude' AS DOUBLE) AS geometric_altitude,
    TRY_CAST(body ->> 'velocity' AS DOUBLE) AS velocity,
    TRY_CAST(body ->> 'onGround' AS BOOLEAN) AS on_ground,
    TRY_CAST(body ->> 'heading' AS DOUBLE) AS heading,
    TRY_CAST(body ->> 'verticalRate' AS DOUBLE) AS vertical_rate
FROM objects
WHERE json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, 'onGround'), 'NULL') IN ('BOOLEAN', 'NULL')
    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(body, [
        'latitude', 'longitude', 'barometricAltitude', 'geometricAltitude', 'velocity', 'heading', 'verticalRate'
    ]))
