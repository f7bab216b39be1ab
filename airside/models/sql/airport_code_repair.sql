-- uses: reported_airports, current_rows
WITH codes AS (
    SELECT icao, iata FROM reported_airports WHERE icao <> '' AND iata <> ''
    GROUP BY icao, iata
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY count(*) DESC, iata) = 1
)
SELECT flight_id, coalesce(dep_iata, d.iata) AS departure_airport_iata,
       coalesce(arr_iata, a.iata) AS arrival_airport_iata,
       departure_airport_iata IS DISTINCT FROM dep_iata AS departure_repaired,
       arrival_airport_iata IS DISTINCT FROM arr_iata AS arrival_repaired
FROM current_rows
LEFT JOIN codes d ON d.icao = dep_icao
LEFT JOIN codes a ON a.icao = arr_icao
