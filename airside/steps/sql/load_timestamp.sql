-- uses: fct_flights
SELECT flight_id, data_retrieved_at, record_ingested_at FROM fct_flights
