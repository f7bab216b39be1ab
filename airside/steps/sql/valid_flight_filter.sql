SELECT record_id, flight_id, dep_iata, dep_icao, arr_iata, arr_icao
FROM bronze_flights
WHERE coalesce(dep_iata, dep_icao) IS NOT NULL AND coalesce(arr_iata, arr_icao) IS NOT NULL
