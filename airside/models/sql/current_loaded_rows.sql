-- The same choice of rows after a load, where a record's place in its batch breaks ties.
-- uses: loaded_bronze
SELECT *
FROM loaded_bronze
WHERE coalesce(dep_iata, dep_icao) IS NOT NULL AND coalesce(arr_iata, arr_icao) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_id
    ORDER BY data_retrieved_at DESC, dep_scheduled DESC, arr_scheduled DESC,
             record_seq DESC, record_id DESC)
