-- uses: response_text AS incoming_text, current_loaded_rows AS current_rows, fct_flights
SELECT * EXCLUDE (record_ingested_at) FROM fct_flights WHERE EXISTS (FROM poll_records)
