-- uses: record_text AS incoming_text, keyed_records, record_json
SELECT * EXCLUDE (unconvertible, key_source),
       NULL::VARCHAR AS api_call_id, NULL::VARCHAR AS aircraft_icao
FROM keyed_records
JOIN record_json USING (record_seq)
WHERE flight_id IS NOT NULL
