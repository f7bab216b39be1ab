-- uses: poll_records
SELECT poll_id, position, retrieved_at, record_json ->> '$.flight.iata' AS flight_iata,
       record_json ->> '$.flight_status' AS flight_status, record_json
FROM poll_records
WHERE position < 100
