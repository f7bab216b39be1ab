-- The latest bronze row of each flight among those with an airport code at both ends.
SELECT *
FROM bronze_flights
WHERE coalesce(dep_iata, dep_icao) IS NOT NULL AND coalesce(arr_iata, arr_icao) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_id
    ORDER BY data_retrieved_at DESC, dep_scheduled DESC, arr_scheduled DESC, record_id DESC)
