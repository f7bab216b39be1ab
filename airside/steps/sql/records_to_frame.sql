-- uses: response_text
SELECT poll_id, position,
       if(json_type(record_json, '$.flight') = 'OBJECT',
          {iata: flight_iata, icao: flight_icao, number: flight_number}, NULL) AS flight,
       if(json_type(record_json, '$.aircraft') = 'OBJECT',
          {iata: aircraft_iata, registration: aircraft_registration, serial: aircraft_serial,
           type: aircraft_type}, NULL) AS aircraft,
       if(json_type(record_json, '$.airline') = 'OBJECT',
          {id: airline_id, name: airline_name, iata: airline_iata, icao: airline_icao},
          NULL) AS airline,
       if(json_type(record_json, '$.codeshare') = 'OBJECT',
          {airline_iata: codeshare_airline_iata, airline_icao: codeshare_airline_icao,
           flight_iata: codeshare_flight_iata, flight_number: codeshare_flight_number},
          NULL) AS codeshare,
       if(json_type(record_json, '$.departure') = 'OBJECT',
          {airport: dep_airport, iata: dep_iata, icao: dep_icao, terminal: dep_terminal,
           gate: dep_gate, delay: dep_delay, scheduled: dep_scheduled, estimated: dep_estimated,
           actual: dep_actual, timezone: dep_timezone}, NULL) AS departure,
       if(json_type(record_json, '$.arrival') = 'OBJECT',
          {airport: arr_airport, iata: arr_iata, icao: arr_icao, terminal: arr_terminal,
           gate: arr_gate, baggage: arr_baggage, delay: arr_delay, scheduled: arr_scheduled,
           estimated: arr_estimated, actual: arr_actual, timezone: arr_timezone}, NULL) AS arrival,
       flight_status, flight_updated AS updated
FROM poll_records
JOIN response_text ON batch_id = poll_id AND record_seq = position
