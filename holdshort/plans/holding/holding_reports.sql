-- Each holding observation once, with its episode's start and its turn in tenths of a degree.
-- uses: enrich_reports
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER visit > INTERVAL 180 SECOND, true) AS opens,
        round((heading - lag(heading) OVER visit) * 10)::BIGINT AS change
    FROM (SELECT DISTINCT * FROM enrich_reports WHERE is_holding)
    WINDOW visit AS (PARTITION BY icao24, airport_icao ORDER BY ts, seq)
)
SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY icao24, airport_icao ORDER BY ts, seq) AS holding_since,
    if(opens, 0, ((change + 1800) % 3600 + 3600) % 3600 - 1800) AS turn
FROM marked
