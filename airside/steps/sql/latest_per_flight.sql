-- uses: current_rows
SELECT flight_id, dep_scheduled, arr_scheduled, data_retrieved_at, record_id FROM current_rows
