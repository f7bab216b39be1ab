-- uses: record_text AS incoming_text, accepted_records
SELECT if(batch_id IS NULL, 'stored', 'new') AS origin,
       coalesce(record_id, record_seq::VARCHAR) AS source_id,
       flight_id, dep_scheduled, arr_scheduled, data_retrieved_at, dep_iata, arr_iata,
       dep_actual, arr_actual, dep_delay, flight_status
FROM (SELECT * FROM bronze_flights UNION ALL BY NAME SELECT * FROM accepted_records)
QUALIFY batch_id IS NOT DISTINCT FROM
        max(batch_id) OVER (PARTITION BY flight_id, dep_scheduled, arr_scheduled)
