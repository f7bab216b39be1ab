-- uses: current_rows
SELECT flight_id, coalesce(flight_iata, flight_icao, flight_number) AS flight_identifier,
       COLUMNS('^flight_(iata|icao|number)$|^aircraft_|^airline_'),
       COLUMNS('^dep_(iata|icao)$') AS "departure_airport_\1",
       dep_airport AS departure_airport_name, dep_terminal, dep_gate,
       dep_delay AS departure_delay_minutes,
       COLUMNS('^dep_(scheduled|estimated|actual)$') AS "departure_\1_time",
       dep_timezone AS departure_timezone,
       COLUMNS('^arr_(iata|icao)$') AS "arrival_airport_\1",
       arr_airport AS arrival_airport_name, arr_terminal, arr_gate, arr_baggage,
       arr_delay AS arrival_delay_minutes,
       COLUMNS('^arr_(scheduled|estimated|actual)$') AS "arrival_\1_time",
       arr_timezone AS arrival_timezone,
       flight_status, flight_updated AS flight_status_updated_at, data_retrieved_at, ingested_at,
       flight_id IS NULL AS is_invalid_flight_id,
       coalesce(dep_iata, dep_icao) IS NULL AS is_missing_departure_airport,
       coalesce(arr_iata, arr_icao) IS NULL AS is_missing_arrival_airport
FROM current_rows
