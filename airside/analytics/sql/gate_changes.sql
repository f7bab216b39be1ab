-- uses: leg_reports
SELECT report_id, flight_iata, dep_scheduled, dep_iata,
       lag(dep_gate) OVER (PARTITION BY flight_iata, dep_scheduled ORDER BY nth) AS old_gate,
       dep_gate AS new_gate,
       date_diff('microsecond', data_retrieved_at, dep_scheduled) / 6e7 AS notice_minutes
FROM leg_reports
WHERE dep_gate <> ''
QUALIFY old_gate <> new_gate
