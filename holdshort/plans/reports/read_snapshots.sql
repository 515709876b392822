-- The records of every successful poll whose whole body is strict, well-typed JSON.
WITH bodies AS (
    SELECT DISTINCT snapshot_id, polled_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM poll_snapshots
    WHERE http_status = 200
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
), records AS (
    SELECT snapshot_id, polled_at, unnest(states) AS record, generate_subscripts(states, 1) AS record_no
    FROM (SELECT *, json_extract(body, '$.states[*]') AS states FROM bodies)
)
SELECT snapshot_id, record_no::INT AS record_no, polled_at AS ts,
    record ->> 'id' AS id, record ->> 'callsign' AS callsign,
    CASE WHEN json_type(record, 'location') = 'OBJECT' THEN {
        lat: TRY_CAST(record ->> '$.location.lat' AS DOUBLE), lon: TRY_CAST(record ->> '$.location.lon' AS DOUBLE)
    } END AS location,
    TRY_CAST(record ->> 'barometricAltitude' AS DOUBLE) AS barometric_altitude,
    TRY_CAST(record ->> 'geometricAltitude' AS DOUBLE) AS geometric_altitude,
    TRY_CAST(record ->> 'velocity' AS DOUBLE) AS velocity,
    TRY_CAST(record ->> 'onGround' AS BOOLEAN) AS on_ground,
    TRY_CAST(record ->> 'heading' AS DOUBLE) AS heading,
    TRY_CAST(record ->> 'verticalRate' AS DOUBLE) AS vertical_rate
FROM records
QUALIFY bool_and(
    list_has_all(['OBJECT', 'NULL'], json_type(record, ['$', '$.location']))
    AND coalesce(json_type(record, 'onGround'), 'NULL') IN ('BOOLEAN', 'NULL')
    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(record, [
        '$.location.lat', '$.location.lon', 'barometricAltitude', 'geometricAltitude', 'velocity', 'heading',
        'verticalRate'
    ]))
) OVER (PARTITION BY snapshot_id)
