-- uses: latest_legs
WITH operated AS (
    SELECT * FROM latest_legs WHERE codeshare_flight_iata IS NULL AND dep_iata IS NOT NULL
)
SELECT dep_iata, nearby_departures, count(*) AS legs, count(dep_actual) AS measured,
       avg(departure_delay) AS avg_departure_delay
FROM (
    SELECT *, (SELECT count(*) - 1 FROM operated b
               WHERE b.dep_iata = a.dep_iata
                 AND b.dep_scheduled BETWEEN a.dep_scheduled - INTERVAL 30 MINUTE
                                         AND a.dep_scheduled + INTERVAL 30 MINUTE)
              AS nearby_departures
    FROM operated a
)
GROUP BY ALL
