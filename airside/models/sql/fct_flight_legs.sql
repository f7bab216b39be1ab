-- uses: latest_legs
SELECT flight_iata, dep_scheduled, dep_scheduled::DATE AS flight_date, l.airline_iata, l.dep_iata,
       l.arr_iata, l.flight_status, l.codeshare_flight_iata IS NOT NULL AS is_codeshare,
       scheduled_hours, departure_delay, arrival_delay, count(*) AS reports,
       min(r.data_retrieved_at) AS first_seen, max(r.data_retrieved_at) AS last_seen
FROM latest_legs l
JOIN leg_reports r USING (flight_iata, dep_scheduled)
GROUP BY ALL
