SELECT *, failures = 0 AS passed
FROM (VALUES
    ('not_null', 'record_id', (SELECT count(*) - count(record_id) FROM bronze_flights)),
    ('not_null', 'flight_id', (SELECT count(*) - count(flight_id) FROM bronze_flights)),
    ('unique', 'record_id', (
        SELECT count(*)
        FROM (SELECT 1 FROM bronze_flights GROUP BY record_id HAVING count(*) > 1))),
    ('unique', 'operation', (
        SELECT count(*)
        FROM (
            SELECT 1 FROM bronze_flights
            WHERE dep_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL
            GROUP BY flight_id, dep_scheduled, arr_scheduled HAVING count(*) > 1)))
) AS checks(check_name, column_name, failures)
