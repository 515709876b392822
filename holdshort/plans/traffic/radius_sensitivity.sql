-- Windows, aircraft and scores per airport under five radii.
-- uses: classified_reports
WITH kept AS (
    SELECT *, date_trunc('minute', ts) AS window_start
    FROM (SELECT *, unnest([10, 20, 35, 50, 80]) AS radius_km FROM classified_reports)
    WHERE km <= radius_km
    QUALIFY row_number() OVER (
        PARTITION BY radius_km, airport_icao, window_start, icao24 ORDER BY ts DESC, seq DESC
    ) = 1
), scored AS (
    SELECT radius_km, airport_icao, window_start, count(*) FILTER (is_holding) AS holding,
        sum(2 * is_inbound::INT + 1.5 * is_outbound::INT + 2.5 * is_holding::INT + runway_load + 0.5)::DOUBLE AS score
    FROM kept GROUP BY ALL
)
SELECT radius_km, airport_icao, count(*) AS windows, aircraft, sum(holding)::BIGINT AS holding_sum,
    avg(score) AS mean_score, max(score) AS peak_score
FROM scored
JOIN (SELECT radius_km, airport_icao, count(DISTINCT icao24) AS aircraft FROM kept GROUP BY ALL)
    USING (radius_km, airport_icao)
GROUP BY ALL
