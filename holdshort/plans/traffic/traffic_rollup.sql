-- Daily traffic per airport, per country and overall.
-- uses: enrich_reports
SELECT day, CASE grouping(country, airport_icao) WHEN 0 THEN 'airport' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country, airport_icao, count(DISTINCT seq) AS reports, count(DISTINCT icao24) AS aircraft,
    count(DISTINCT icao24) FILTER (is_inbound) AS inbound_aircraft,
    count(DISTINCT icao24) FILTER (is_holding) AS holding_aircraft
FROM (SELECT *, ts::DATE AS day FROM enrich_reports) JOIN airports ON icao_code = airport_icao
GROUP BY day, ROLLUP (country, airport_icao)
