-- The records of the saved responses as flat text.
-- uses: poll_records
SELECT position AS record_seq, poll_id AS batch_id, retrieved_at AS data_retrieved_at,
       record_json ->> '$.flight.iata' AS flight_iata,
       record_json ->> '$.flight.icao' AS flight_icao,
       record_json ->> '$.flight.number' AS flight_number,
       record_json ->> '$.aircraft.iata' AS aircraft_iata,
       record_json ->> '$.aircraft.registration' AS aircraft_registration,
       record_json ->> '$.aircraft.serial' AS aircraft_serial,
       record_json ->> '$.aircraft.type' AS aircraft_type,
       record_json ->> '$.airline.id' AS airline_id,
       record_json ->> '$.airline.name' AS airline_name,
       record_json ->> '$.airline.iata' AS airline_iata,
       record_json ->> '$.airline.icao' AS airline_icao,
       record_json ->> '$.codeshare.airline_iata' AS codeshare_airline_iata,
       record_json ->> '$.codeshare.airline_icao' AS codeshare_airline_icao,
       record_json ->> '$.codeshare.flight_iata' AS codeshare_flight_iata,
       record_json ->> '$.codeshare.flight_number' AS codeshare_flight_number,
       record_json ->> '$.departure.airport' AS dep_airport,
       record_json ->> '$.departure.iata' AS dep_iata,
       record_json ->> '$.departure.icao' AS dep_icao,
       record_json ->> '$.departure.terminal' AS dep_terminal,
       record_json ->> '$.departure.gate' AS dep_gate,
       record_json ->> '$.departure.delay' AS dep_delay,
       record_json ->> '$.departure.scheduled' AS dep_scheduled,
       record_json ->> '$.departure.estimated' AS dep_estimated,
       record_json ->> '$.departure.actual' AS dep_actual,
       record_json ->> '$.departure.timezone' AS dep_timezone,
       record_json ->> '$.arrival.airport' AS arr_airport,
       record_json ->> '$.arrival.iata' AS arr_iata,
       record_json ->> '$.arrival.icao' AS arr_icao,
       record_json ->> '$.arrival.terminal' AS arr_terminal,
       record_json ->> '$.arrival.gate' AS arr_gate,
       record_json ->> '$.arrival.baggage' AS arr_baggage,
       record_json ->> '$.arrival.delay' AS arr_delay,
       record_json ->> '$.arrival.scheduled' AS arr_scheduled,
       record_json ->> '$.arrival.estimated' AS arr_estimated,
       record_json ->> '$.arrival.actual' AS arr_actual,
       record_json ->> '$.arrival.timezone' AS arr_timezone,
       record_json ->> '$.flight_status' AS flight_status,
       record_json ->> '$.updated' AS flight_updated
FROM poll_records
