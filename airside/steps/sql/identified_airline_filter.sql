-- uses: current_rows
SELECT flight_id, airline_id, airline_iata, airline_icao, airline_name
FROM current_rows
WHERE coalesce(airline_id::VARCHAR, airline_iata) IS NOT NULL
