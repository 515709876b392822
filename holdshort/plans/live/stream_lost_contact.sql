-- The airborne inbound observations that two minutes of silence follow.
-- uses: stream_enrich_messages
SELECT seq, icao24, airport_icao, altitude_m, distance_km, ts AS last_seen,
    lead(ts) OVER (PARTITION BY icao24 ORDER BY ts, seq) AS resumed_at
FROM stream_enrich_messages
QUALIFY is_inbound AND NOT on_ground AND coalesce(resumed_at, max(ts) OVER ()) - ts >= INTERVAL 120 SECOND
