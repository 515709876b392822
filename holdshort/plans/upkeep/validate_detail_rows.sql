-- Each inbound or holding observation per target table, with the first length limit that it breaks.
-- uses: stream_enrich_messages
SELECT seq, target, icao24, callsign, airport_icao,
    CASE
        WHEN length(icao24) > 10 THEN 'icao24_too_long' WHEN length(airport_icao) > 4 THEN 'airport_too_long'
        WHEN length(callsign) > 20 THEN 'callsign_too_long'
    END AS reject_reason
FROM (
    SELECT *, 'inbound' AS target FROM stream_enrich_messages WHERE is_inbound
    UNION ALL
    SELECT *, 'holding' FROM stream_enrich_messages WHERE is_holding
)
