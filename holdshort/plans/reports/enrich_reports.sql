-- The observations: classified reports within 50 km of a tracked airport.
-- uses: classified_reports
SELECT * EXCLUDE (km) FROM classified_reports WHERE km <= 50
