-- The addresses with at least one in 500 reports.
-- uses: normalize_reports
SELECT icao24, count(*) AS reports, (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM normalize_reports
GROUP BY icao24
QUALIFY reports * 500 >= total_reports
