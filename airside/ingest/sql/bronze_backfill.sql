-- uses: archived_records AS typed_records, inserted_rows
SELECT record_seq AS report_id, batch_id, flight_id,
       * EXCLUDE (record_seq, batch_id, flight_id, api_call_id, aircraft_icao)
FROM inserted_rows
