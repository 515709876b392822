-- The stored windows under other weights, ranked within each window.
SELECT *, if(new_score IS NULL, NULL, rank() OVER (PARTITION BY window_start ORDER BY new_score DESC NULLS LAST))::INT
    AS new_rank
FROM (
    SELECT airport_icao, window_start, congestion_score AS old_score,
        (congestion_score - 2 * inbound_count - 1.5 * outbound_count - 2.5 * holding_count - runway_load) * 2
            AS aircraft,
        1.5 * inbound_count + outbound_count + 4 * holding_count + 2 * runway_load + 0.25 * aircraft AS new_score
    FROM stored_metrics
)
