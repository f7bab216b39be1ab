-- uses: fct_flights
SELECT flight_id, departure_scheduled_time, flight_key FROM fct_flights
