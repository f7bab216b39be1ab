-- uses: record_text AS incoming_text, leniently_keyed_records AS keyed_records, upsert_flights
SELECT * FROM upsert_flights
