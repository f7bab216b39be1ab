-- uses: response_text AS incoming_text, accepted_records
SELECT poll_id, retrieved_at, http_status,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN records_fetched = 0 THEN 'empty'
            WHEN records_fetched = records_unkeyed THEN 'no_keys'
            WHEN rows_ingested = 0 THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       records_fetched, records_unkeyed, rows_ingested
FROM (
    SELECT *,
           (SELECT count(*) FROM keyed_records WHERE batch_id = poll_id) AS records_fetched,
           (SELECT count(*) FROM keyed_records WHERE batch_id = poll_id AND flight_id IS NULL)
               AS records_unkeyed,
           (SELECT count(*) FROM accepted_records WHERE batch_id = poll_id) AS rows_ingested
    FROM polls
)
