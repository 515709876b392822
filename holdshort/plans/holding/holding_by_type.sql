-- Episodes of a minute or more per airport and aircraft type.
-- uses: holding_episodes
SELECT airport_icao, typecode AS type, count(*) AS episodes, count(DISTINCT icao24) AS aircraft,
    sum(holding_duration_min) AS total_minutes,
    list_sort(list(holding_duration_min))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(holding_duration_min))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM holding_episodes LEFT JOIN aircraft_metadata USING (icao24)
WHERE holding_duration_min >= 1
GROUP BY airport_icao, typecode
