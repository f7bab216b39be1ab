-- uses: conform_to_bronze
SELECT batch_id, record_seq, data_retrieved_at, api_call_id FROM conform_to_bronze
