-- uses: latest_legs
WITH RECURSIVE used AS (
    SELECT dep_iata, arr_iata, dep_scheduled, arr_scheduled FROM latest_legs
    WHERE arr_iata IS NOT NULL AND arr_scheduled > dep_scheduled
      AND flight_status IS DISTINCT FROM 'cancelled'
), stops(origin_iata, travel_date, airport_iata, ready) AS (
    SELECT dep_iata, dep_scheduled::DATE, dep_iata, dep_scheduled::DATE::TIMESTAMP
    FROM used WHERE dep_iata IN ('LIS', 'OPO', 'FNC', 'PDL', 'VRL')
    UNION
    SELECT origin_iata, travel_date, arr_iata, arr_scheduled + INTERVAL 45 MINUTE
    FROM stops
    JOIN used ON dep_iata = airport_iata AND dep_scheduled >= ready
             AND arr_scheduled < travel_date + INTERVAL 48 HOUR
)
SELECT origin_iata, travel_date, airport_iata, min(ready) - INTERVAL 45 MINUTE AS earliest_arrival
FROM stops
WHERE airport_iata <> origin_iata
GROUP BY ALL
