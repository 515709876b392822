-- The first observation of each episode at which the net turn reaches 270 degrees either way.
-- uses: stream_enrich_messages, holding_reports
SELECT seq, ts, icao24, airport_icao, callsign, holding_since, net / 10 AS net_turn_deg
FROM (
    SELECT *, sum(turn) OVER (PARTITION BY icao24, airport_icao, holding_since ORDER BY ts, seq) AS net
    FROM holding_reports
)
WHERE abs(net) >= 2700
QUALIFY row_number() OVER (PARTITION BY icao24, airport_icao, holding_since ORDER BY ts, seq) = 1
