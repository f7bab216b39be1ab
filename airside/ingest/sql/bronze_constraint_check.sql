-- uses: record_text AS incoming_text, repeated_operations
SELECT batch_id, count(*) AS records, count(*) - count(flight_id) AS null_flight_ids,
       (SELECT count(*) FROM repeated_operations r WHERE r.batch_id = k.batch_id)
           AS repeated_triples,
       (SELECT coalesce(sum(r.records), 0)::BIGINT FROM repeated_operations r
        WHERE r.batch_id = k.batch_id) AS conflicting_records,
       batch_id NOT IN (SELECT batch_id FROM repeated_operations) AS passed
FROM keyed_records k
GROUP BY batch_id
