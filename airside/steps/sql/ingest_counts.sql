-- uses: record_text AS incoming_text, accepted_records
SELECT *, CASE WHEN records_fetched = records_unkeyed THEN 'no_keys'
               WHEN rows_ingested = 0 THEN 'rejected' ELSE 'loaded' END AS outcome
FROM (
    SELECT batch_id, max(data_retrieved_at) AS retrieved_at, count(*) AS records_fetched,
           count(*) - count(flight_id) AS records_unkeyed,
           (SELECT count(*) FROM accepted_records a WHERE a.batch_id = k.batch_id) AS rows_ingested,
           sum(if(flight_id IS NULL, 0, unconvertible))::BIGINT AS unconvertible_values,
           (SELECT count(*) FROM repeated_operations r WHERE r.batch_id = k.batch_id)
               AS repeated_triples
    FROM keyed_records k
    GROUP BY batch_id
)
