-- uses: current_rows
SELECT column_name, flight_id, record_id, dep_icao, arr_icao, data_retrieved_at
FROM (
    SELECT *,
           unnest(['flight_identifier', 'departure_airport_iata', 'arrival_airport_iata'])
               AS column_name,
           unnest([coalesce(flight_iata, flight_icao, flight_number), dep_iata, arr_iata]) AS tested
    FROM current_rows
)
WHERE tested IS NULL
