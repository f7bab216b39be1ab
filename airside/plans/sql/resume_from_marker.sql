-- uses: pending_text AS incoming_text, loaded_bronze
SELECT if(batch_id IS NULL, 'stored', 'new') AS origin,
       coalesce(record_id, batch_id || ':' || record_seq) AS source_id,
       flight_id, data_retrieved_at, dep_iata, arr_iata, dep_scheduled, arr_scheduled, dep_delay,
       flight_status, (FROM saved_marker) AS old_marker,
       coalesce((SELECT max(retrieved_at) FROM pending_polls), (FROM saved_marker)) AS new_marker
FROM loaded_bronze
