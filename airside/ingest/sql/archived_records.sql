-- The archive's distinct reports in the shape of typed records.
SELECT DISTINCT * RENAME (report_id AS record_seq), 0 AS unconvertible FROM flight_reports
