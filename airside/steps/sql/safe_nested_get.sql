-- uses: response_text
SELECT batch_id AS poll_id, record_seq AS position,
       * EXCLUDE (batch_id, record_seq, data_retrieved_at)
FROM response_text
