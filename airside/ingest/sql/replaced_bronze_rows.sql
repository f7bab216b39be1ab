-- uses: record_text AS incoming_text, accepted_records
SELECT b.record_id, flight_id, b.dep_scheduled, b.data_retrieved_at, batch_id AS removed_by_batch,
       coalesce(bool_and(b.data_retrieved_at > first_batch.data_retrieved_at), false) AS was_newer
FROM bronze_flights b
JOIN (
    SELECT * FROM accepted_records QUALIFY batch_id = min(batch_id) OVER (PARTITION BY flight_id)
) first_batch USING (flight_id)
GROUP BY ALL
