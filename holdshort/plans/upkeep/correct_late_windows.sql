-- The windows with a report more than two minutes late, scored without and with such reports.
-- uses: enrich_reports, airport_window_metrics
WITH late AS (
    SELECT seq FROM (SELECT DISTINCT seq, ts FROM position_reports)
    QUALIFY max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts > INTERVAL 2 MINUTE
), observations AS (
    SELECT DISTINCT *, date_trunc('minute', ts) AS window_start FROM enrich_reports
), timely AS (
    SELECT * FROM observations ANTI JOIN late USING (seq)
    QUALIFY row_number() OVER (PARTITION BY airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC) = 1
), first_written AS (
    SELECT airport_icao, window_start,
        sum(2 * is_inbound::INT + 1.5 * is_outbound::INT + 2.5 * is_holding::INT + runway_load + 0.5)::DOUBLE AS score
    FROM timely GROUP BY ALL
)
SELECT airport_icao, window_start, count(*) AS late_reports, score AS score_before, congestion_score AS score_after
FROM observations
JOIN late USING (seq)
JOIN airport_window_metrics USING (airport_icao, window_start)
LEFT JOIN first_written USING (airport_icao, window_start)
GROUP BY ALL
