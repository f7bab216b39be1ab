SELECT airline_iata, flight_status, count(*) AS stored_rows, count(DISTINCT flight_id) AS flights,
       avg(dep_delay) AS avg_dep_delay, max(data_retrieved_at) AS last_retrieved_at
FROM bronze_flights
GROUP BY ALL
