-- uses: leg_reports
SELECT *, date_diff('microsecond', dep_actual, arr_actual) / 6e7 AS flown_minutes
FROM (
    SELECT DISTINCT ON (flight_iata, dep_scheduled)
           flight_iata, dep_scheduled, report_id AS takeoff_report_id, dep_actual
    FROM leg_reports WHERE dep_actual IS NOT NULL ORDER BY nth
)
LEFT JOIN (
    SELECT DISTINCT ON (flight_iata, dep_scheduled)
           flight_iata, dep_scheduled, report_id AS landing_report_id, arr_actual
    FROM leg_reports WHERE arr_actual IS NOT NULL ORDER BY nth
) USING (flight_iata, dep_scheduled)
