-- uses: record_text AS incoming_text, keyed_records
SELECT * EXCLUDE (data_retrieved_at, unconvertible, key_source)
FROM keyed_records
WHERE flight_id IS NOT NULL
