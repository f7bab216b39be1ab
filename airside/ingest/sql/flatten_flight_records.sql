-- uses: record_text AS incoming_text, typed_records
SELECT record_seq, batch_id, data_retrieved_at,
       flight_iata, flight_icao, flight_number, aircraft_iata, aircraft_registration,
       aircraft_serial, aircraft_type, airline_id, airline_name, airline_iata, airline_icao,
       codeshare_airline_iata, codeshare_airline_icao, codeshare_flight_iata,
       codeshare_flight_number, dep_airport, dep_iata, dep_icao, dep_terminal, dep_gate,
       dep_delay, dep_scheduled, dep_estimated, dep_actual, dep_timezone, arr_airport, arr_iata,
       arr_icao, arr_terminal, arr_gate, arr_baggage, arr_delay, arr_scheduled, arr_estimated,
       arr_actual, arr_timezone, flight_status, flight_updated, unconvertible
FROM typed_records
