-- uses: record_text AS incoming_text, merged_rows AS current_rows, fct_flights
SELECT flight_id, merge_action, flight_key, f.airline_iata, departure_airport_iata,
       arrival_airport_iata, departure_scheduled_time, scheduled_flight_duration_hours,
       departure_delay_minutes_actual, arrival_delay_minutes_actual, flight_status_description,
       f.data_retrieved_at
FROM fct_flights f
JOIN current_rows USING (flight_id)
