-- uses: ingest_saved_responses
SELECT poll_id, position, flight_id, data_retrieved_at, airline_id, airline_iata, dep_iata,
       arr_iata, dep_scheduled, dep_actual, arr_scheduled, arr_actual, dep_delay, arr_delay,
       flight_status, flight_updated
FROM ingest_saved_responses
