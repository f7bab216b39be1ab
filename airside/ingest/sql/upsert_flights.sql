-- uses: record_text AS incoming_text, loaded_bronze, record_json
SELECT if(batch_id IS NULL, 'stored', 'new') AS origin,
       coalesce(record_id, record_seq::VARCHAR) AS source_id,
       loaded_bronze.* EXCLUDE (batch_id, record_seq, record_id, raw_json, ingested_at),
       coalesce(loaded_bronze.raw_json, record_json.raw_json::VARCHAR) AS raw_json
FROM loaded_bronze
LEFT JOIN record_json USING (record_seq)
