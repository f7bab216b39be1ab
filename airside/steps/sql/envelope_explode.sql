-- uses: poll_records
SELECT poll_id, position, record_json FROM poll_records
