-- uses: response_text AS incoming_text, inserted_rows
SELECT poll_id, position, inserted_rows.* EXCLUDE (batch_id, record_seq), record_json AS raw_json
FROM inserted_rows
JOIN poll_records ON poll_id = batch_id AND position = record_seq
