-- uses: leg_reports
SELECT DISTINCT flight_iata, dep_scheduled, flight_updated, flight_status
FROM leg_reports
WHERE flight_updated IS NOT NULL
