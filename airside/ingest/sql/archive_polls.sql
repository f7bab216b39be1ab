-- The archive after the saved responses were appended, without the report ids.
-- uses: response_text AS incoming_text, typed_records
SELECT DISTINCT 'stored' AS origin, report_id::VARCHAR AS source_id, * EXCLUDE (report_id)
FROM flight_reports
UNION ALL BY NAME
SELECT 'new' AS origin, batch_id || ':' || record_seq AS source_id,
       * EXCLUDE (record_seq, unconvertible)
FROM typed_records ANTI JOIN flight_reports USING (batch_id)
