-- uses: fct_flights, dim_airlines, dim_airports
SELECT airline_iata, departure_airport_iata,
       (SELECT d.airline_name FROM dim_airlines d WHERE d.airline_iata = f.airline_iata)
           AS airline_name,
       (SELECT min(d.airport_name) FROM dim_airports d WHERE airport_iata = departure_airport_iata)
           AS airport_name,
       count(*) AS flights, count(*) FILTER (flight_status = 'cancelled') AS cancelled,
       avg(departure_delay_minutes_actual) AS avg_departure_delay,
       avg(arrival_delay_minutes_actual) AS avg_arrival_delay
FROM fct_flights f
GROUP BY airline_iata, departure_airport_iata
