-- uses: latest_legs
WITH flown AS (
    SELECT * FROM latest_legs WHERE codeshare_flight_iata IS NULL AND arr_actual > dep_actual
)
SELECT airline_iata, count(*) AS legs, max(airborne) AS peak_flights,
       first(dep_actual ORDER BY airborne DESC, dep_actual) AS peak_at
FROM (
    SELECT *, (SELECT count(*) FROM flown b
               WHERE b.airline_iata IS NOT DISTINCT FROM a.airline_iata
                 AND b.dep_actual <= a.dep_actual AND a.dep_actual < b.arr_actual) AS airborne
    FROM flown a
)
GROUP BY airline_iata
