-- Each current flight's two ends, where they have an IATA code.
-- uses: current_rows
SELECT *
FROM (
    SELECT flight_id, unnest([dep_iata, arr_iata]) AS airport_iata,
           unnest([dep_airport, arr_airport]) AS airport_name,
           unnest(['departure', 'arrival']) AS airport_role
    FROM current_rows
)
WHERE airport_iata IS NOT NULL
