-- Low traffic per untracked airport and the tracked airport that is credited with most of it.
-- uses: nearest_airport_worldwide, enrich_reports
WITH low AS (
    SELECT DISTINCT seq, r.icao24, n.airport_icao, o.airport_icao AS credited
    FROM normalize_reports r
    JOIN nearest_airport_worldwide n USING (seq)
    LEFT JOIN enrich_reports o USING (seq)
    JOIN airports ON icao_code = n.airport_icao
    WHERE (r.on_ground OR r.altitude < 1500) AND tracked_ordinal IS NULL
)
SELECT airport_icao, count(*) AS reports, count(DISTINCT icao24) AS aircraft, count(credited) AS credited_elsewhere,
    first(credited ORDER BY credits DESC, credited) AS credited_to
FROM (SELECT *, count(credited) OVER (PARTITION BY airport_icao, credited) AS credits FROM low)
GROUP BY airport_icao
