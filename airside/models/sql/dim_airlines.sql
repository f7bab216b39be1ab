-- uses: current_rows
SELECT DISTINCT ON (airline_iata) airline_id, airline_iata, airline_icao, airline_name
FROM current_rows
WHERE coalesce(airline_id::VARCHAR, airline_iata) IS NOT NULL
ORDER BY airline_name NULLS LAST, airline_id NULLS LAST, airline_icao NULLS LAST
