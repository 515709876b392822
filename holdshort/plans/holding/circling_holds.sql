-- The net and total turn of every episode.
-- uses: holding_reports
SELECT icao24, airport_icao, holding_since, max(ts) AS last_seen, sum(turn) / 10 AS net_turn_deg,
    sum(abs(turn)) / 10 AS total_turn_deg, abs(sum(turn)) >= 2700 AS is_circling
FROM holding_reports
GROUP BY ALL
