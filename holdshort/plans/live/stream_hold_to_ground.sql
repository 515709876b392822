-- Each holding observation with its flight's first ground report in the next half hour.
-- uses: stream_enrich_messages
SELECT h.seq, h.ts, h.icao24, h.callsign, h.airport_icao, min(g.ts) AS ground_ts,
    (epoch_us(min(g.ts)) - epoch_us(h.ts)) / 6e7 AS wait_minutes
FROM stream_enrich_messages h
LEFT JOIN (SELECT * FROM stream_enrich_messages WHERE on_ground) g
    ON g.icao24 = h.icao24 AND g.callsign = h.callsign AND g.airport_icao = h.airport_icao
    AND g.ts > h.ts AND g.ts <= h.ts + INTERVAL 30 MINUTE
WHERE h.is_holding AND h.callsign IS NOT NULL
GROUP BY h.seq, h.ts, h.icao24, h.callsign, h.airport_icao
