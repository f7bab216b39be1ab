-- uses: record_text AS incoming_text, keyed_records
SELECT batch_id, record_seq, flight_id FROM keyed_records WHERE key_source = 'icao'
