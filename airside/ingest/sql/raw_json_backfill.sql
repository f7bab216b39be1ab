SELECT record_id, flight_id, aircraft_iata, coalesce(aircraft_icao, found) AS aircraft_icao,
       b.aircraft_icao IS NULL AND found IS NOT NULL AS was_filled
FROM (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS record,
           CASE WHEN json_type(record, '$.aircraft.icao') = 'VARCHAR'
                THEN record ->> '$.aircraft.icao' END AS found
    FROM bronze_flights
) b
