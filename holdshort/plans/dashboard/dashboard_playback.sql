-- The size of both boards at every five-minute mark.
-- uses: enrich_reports, holding_reports
WITH shown AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, o.ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS as_of,
        o.airport_icao, o.icao24, bool_or(o.is_inbound) AS inbound,
        max(epoch_us(h.ts) - epoch_us(h.holding_since)) / 6e7 AS wait
    FROM enrich_reports o LEFT JOIN holding_reports h USING (seq)
    WHERE (o.is_inbound OR o.is_holding) AND as_of - o.ts < INTERVAL 2 MINUTE
    GROUP BY ALL
)
SELECT as_of, airport_icao, count(*) FILTER (inbound) AS inbound_aircraft,
    count(*) FILTER (wait >= 1) AS holding_aircraft, max(wait) FILTER (wait >= 1) AS longest_holding_min
FROM shown
GROUP BY ALL
