SELECT flight_id, count(*) AS stored_rows, count(DISTINCT dep_scheduled) AS scheduled_departures,
       count(DISTINCT data_retrieved_at) AS retrieval_times
FROM bronze_flights
GROUP BY flight_id
HAVING count(*) > 1
