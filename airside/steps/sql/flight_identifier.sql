SELECT record_id, list_any_value([flight_iata, flight_icao, flight_number]) AS flight_identifier
FROM bronze_flights
