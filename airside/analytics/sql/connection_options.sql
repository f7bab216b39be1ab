-- uses: latest_legs
WITH used AS (
    SELECT * FROM latest_legs
    WHERE codeshare_flight_iata IS NULL AND flight_status IS DISTINCT FROM 'cancelled'
)
SELECT i.flight_iata, i.dep_scheduled, i.arr_iata, count(o.report_id) AS connections,
       count(*) FILTER (o.airline_iata = i.airline_iata) AS same_airline,
       CASE WHEN i.arr_actual IS NOT NULL
            THEN count(*) FILTER (o.dep_scheduled < i.arr_actual + INTERVAL 45 MINUTE) END AS missed
FROM used i
LEFT JOIN used o
       ON o.dep_iata = i.arr_iata
      AND o.dep_scheduled BETWEEN i.arr_scheduled + INTERVAL 45 MINUTE
                              AND i.arr_scheduled + INTERVAL 240 MINUTE
WHERE i.arr_iata IS NOT NULL AND i.arr_scheduled > i.dep_scheduled
GROUP BY i.flight_iata, i.dep_scheduled, i.arr_iata, i.arr_actual
