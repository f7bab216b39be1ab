-- uses: record_text AS incoming_text, keyed_records
WITH given AS (
    UNPIVOT (SELECT * EXCLUDE (batch_id, data_retrieved_at) FROM incoming_text)
    ON COLUMNS(* EXCLUDE (record_seq)) INTO NAME column_name VALUE raw_value
), converted AS (
    UNPIVOT (SELECT record_seq, COLUMNS(* EXCLUDE (record_seq))::VARCHAR FROM typed_records)
    ON COLUMNS(* EXCLUDE (record_seq)) INTO NAME column_name VALUE typed_value
)
SELECT record_seq, column_name, batch_id,
       if(column_name IN ('airline_id', 'dep_delay', 'arr_delay'), 'int', 'timestamp')
           AS target_type,
       raw_value, flight_id IS NOT NULL AS blocks_batch
FROM given
ANTI JOIN converted USING (record_seq, column_name)
JOIN keyed_records USING (record_seq)
