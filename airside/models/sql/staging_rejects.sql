-- uses: current_rows
SELECT b.record_id, flight_id,
       coalesce(b.flight_iata, b.flight_icao, b.flight_number) AS flight_identifier,
       flight_id IS NULL AS is_invalid_flight_id,
       coalesce(b.dep_iata, b.dep_icao) IS NULL AS is_missing_departure_airport,
       coalesce(b.arr_iata, b.arr_icao) IS NULL AS is_missing_arrival_airport,
       if(is_invalid_flight_id OR is_missing_departure_airport OR is_missing_arrival_airport,
          'invalid', 'superseded') AS reason,
       kept.record_id AS kept_record_id
FROM bronze_flights b
LEFT JOIN current_rows kept USING (flight_id)
WHERE b.record_id NOT IN (SELECT record_id FROM current_rows)
