SELECT record_id, flight_id IS NULL AS is_invalid_flight_id,
       coalesce(dep_iata, dep_icao) IS NULL AS is_missing_departure_airport,
       coalesce(arr_iata, arr_icao) IS NULL AS is_missing_arrival_airport
FROM bronze_flights
