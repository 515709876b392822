-- Time per airport, day, measure and colour.
WITH labelled AS (
    SELECT *, 'congestion_score' AS measure,
        CASE
            WHEN congestion_score >= 70 THEN 'red' WHEN congestion_score >= 50 THEN 'orange'
            WHEN congestion_score >= 30 THEN 'yellow' ELSE 'green'
        END AS band
    FROM stored_metrics WHERE NOT isnan(congestion_score)
    UNION ALL
    SELECT *, 'runway_load', CASE WHEN runway_load >= 10 THEN 'red' WHEN runway_load >= 5 THEN 'yellow' ELSE 'green' END
    FROM stored_metrics WHERE runway_load IS NOT NULL
)
SELECT *, windows / sum(windows) OVER (PARTITION BY airport_icao, day, measure) AS share
FROM (
    SELECT airport_icao, window_start::DATE AS day, measure, band, count(*) AS windows,
        sum(epoch_us(window_end) - epoch_us(window_start)) / 6e7 AS minutes
    FROM labelled GROUP BY ALL
)
