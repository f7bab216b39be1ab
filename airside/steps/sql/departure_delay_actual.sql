-- uses: fct_flights
SELECT flight_id, departure_scheduled_time, departure_actual_time, departure_delay_minutes_actual
FROM fct_flights
