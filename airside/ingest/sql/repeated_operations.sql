-- Fully known operations that a batch lists more than once.
-- uses: keyed_records
SELECT batch_id, flight_id, dep_scheduled, arr_scheduled, count(*) AS records
FROM keyed_records
WHERE flight_id IS NOT NULL AND dep_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
