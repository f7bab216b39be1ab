-- uses: fct_flights
SELECT grouping(flight_date, airline_iata, flight_status_description)::INT AS total_level,
       flight_date, airline_iata, flight_status_description, count(*) AS flights,
       avg(departure_delay_minutes_actual) AS avg_departure_delay,
       sum(scheduled_flight_duration_hours) AS scheduled_hours
FROM (SELECT *, departure_scheduled_time::DATE AS flight_date FROM fct_flights)
GROUP BY CUBE (flight_date, airline_iata, flight_status_description)
HAVING count(*) > 0
