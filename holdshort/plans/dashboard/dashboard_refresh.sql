-- The size and main total of each panel.
-- uses: busiest_airports, arrivals_departures, congestion_over_time, runway_load
-- uses: inbound_overview, holding_overview, congestion_heatmap
SELECT panel, row_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'busiest_airports' AS panel, count(*) AS row_count, sum(congestion_score) AS total FROM busiest_airports
    UNION ALL SELECT 'arrivals_departures', count(*), sum(arrivals + departures) FROM arrivals_departures
    UNION ALL SELECT 'congestion_over_time', count(*), sum(congestion) FROM congestion_over_time
    UNION ALL SELECT 'runway_load', count(*), sum(r.runway_load) FROM runway_load r
    UNION ALL SELECT 'inbound_overview', count(*), sum(distance_km) FROM inbound_overview
    UNION ALL SELECT 'holding_overview', count(*), sum(holding_min) FROM holding_overview
    UNION ALL SELECT 'congestion_heatmap', count(*), sum(congestion_score) FROM congestion_heatmap
)
