-- uses: leg_reports
SELECT report_id, flight_iata, dep_scheduled, flight_status, flight_updated,
       max(flight_updated) OVER leg AS newest_known,
       date_diff('microsecond', flight_updated, newest_known) / 6e7 AS minutes_behind,
       lead(nth) OVER leg IS NULL AS is_last
FROM leg_reports
WINDOW leg AS (PARTITION BY flight_iata, dep_scheduled ORDER BY nth)
QUALIFY flight_updated < newest_known
