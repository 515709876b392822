-- The metrics after the last two hours were scored again with a radius of 30 km.
-- uses: message_metrics
WITH kept AS (
    SELECT *, date_trunc('minute', ts) AS window_start
    FROM classified_reports
    WHERE km <= 30 AND ts >= (SELECT date_trunc('minute', max(ts) - INTERVAL 2 HOUR) FROM state_vectors)
    QUALIFY row_number() OVER (PARTITION BY airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC) = 1
)
SELECT *, false AS replayed, 1::BIGINT AS history_rows
FROM message_metrics ANTI JOIN kept USING (airport_icao, window_start)
UNION ALL
SELECT airport_icao, window_start, window_start + INTERVAL 1 MINUTE, count(*) FILTER (is_inbound),
    count(*) FILTER (is_outbound), count(*) FILTER (is_arrival), count(*) FILTER (is_departure),
    count(*) FILTER (is_holding), sum(runway_load)::BIGINT,
    sum(2 * is_inbound::INT + 1.5 * is_outbound::INT + 2.5 * is_holding::INT + runway_load + 0.5), true, 1
FROM kept
GROUP BY airport_icao, window_start
