-- uses: fct_flights
SELECT flight_id, arrival_scheduled_time, arrival_actual_time, arrival_delay_minutes_actual
FROM fct_flights
