-- uses: stg_flights
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, *
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^flight_id|_airport_iata$')) FROM stg_flights)
        ON COLUMNS(*) INTO NAME column_name VALUE failures
    )
    UNION ALL
    SELECT 'unique', 'flight_id', count(*)
    FROM (SELECT 1 FROM stg_flights GROUP BY flight_id HAVING count(flight_id) > 1)
)
