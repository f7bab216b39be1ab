-- uses: record_text AS incoming_text, keyed_records
SELECT record_seq, batch_id, key_source, flight_id, flight_id IS NOT NULL AS kept,
       NOT kept AND flight_icao IS NOT NULL AS recoverable
FROM keyed_records
