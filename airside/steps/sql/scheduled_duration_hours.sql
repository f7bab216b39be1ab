-- uses: fct_flights
SELECT flight_id, departure_scheduled_time, arrival_scheduled_time, scheduled_flight_duration_hours
FROM fct_flights
