-- uses: record_text AS incoming_text, accepted_records
SELECT * FROM bronze_flights ANTI JOIN accepted_records USING (flight_id)
