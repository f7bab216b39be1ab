-- The distinct decoded records as flat text.
SELECT DISTINCT record_seq, batch_id, retrieved_at AS data_retrieved_at,
       flight.iata AS flight_iata, flight.icao AS flight_icao, flight.number AS flight_number,
       aircraft.iata AS aircraft_iata, aircraft.registration AS aircraft_registration,
       aircraft.serial AS aircraft_serial, aircraft.type AS aircraft_type,
       airline.id AS airline_id, airline.name AS airline_name, airline.iata AS airline_iata,
       airline.icao AS airline_icao, codeshare.airline_iata AS codeshare_airline_iata,
       codeshare.airline_icao AS codeshare_airline_icao,
       codeshare.flight_iata AS codeshare_flight_iata,
       codeshare.flight_number AS codeshare_flight_number, departure.airport AS dep_airport,
       departure.iata AS dep_iata, departure.icao AS dep_icao, departure.terminal AS dep_terminal,
       departure.gate AS dep_gate, departure.delay AS dep_delay,
       departure.scheduled AS dep_scheduled, departure.estimated AS dep_estimated,
       departure.actual AS dep_actual, departure.timezone AS dep_timezone,
       arrival.airport AS arr_airport, arrival.iata AS arr_iata, arrival.icao AS arr_icao,
       arrival.terminal AS arr_terminal, arrival.gate AS arr_gate, arrival.baggage AS arr_baggage,
       arrival.delay AS arr_delay, arrival.scheduled AS arr_scheduled,
       arrival.estimated AS arr_estimated, arrival.actual AS arr_actual,
       arrival.timezone AS arr_timezone, flight_status, updated AS flight_updated
FROM flight_records
