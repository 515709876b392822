-- Counts and score per airport and window.
-- uses: sightings
SELECT airport_icao, window_start, window_end,
    count(*) FILTER (is_inbound) AS inbound_count, count(*) FILTER (is_outbound) AS outbound_count,
    count(*) FILTER (is_arrival) AS arrivals, count(*) FILTER (is_departure) AS departures,
    count(*) FILTER (is_holding) AS holding_count, sum(s.runway_load)::BIGINT AS runway_load,
    sum(2 * is_inbound::INT + 1.5 * is_outbound::INT + 2.5 * is_holding::INT + s.runway_load + 0.5)::DOUBLE
        AS congestion_score
FROM sightings s
GROUP BY ALL
