-- The distinct reports that name a leg, numbered in order within it.
SELECT *, row_number() OVER (
              PARTITION BY flight_iata, dep_scheduled ORDER BY data_retrieved_at, report_id) AS nth
FROM (SELECT DISTINCT * FROM flight_reports)
WHERE flight_iata IS NOT NULL AND dep_scheduled IS NOT NULL
