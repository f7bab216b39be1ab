-- uses: latest_legs
SELECT *, CASE WHEN on_time_rate IS NOT NULL
               THEN rank() OVER (ORDER BY on_time_rate DESC NULLS LAST)::INT END AS punctuality_rank
FROM (
    SELECT airline_iata, count(*) AS legs,
           count(*) FILTER (flight_status = 'cancelled') AS cancelled,
           count(*) FILTER (flight_status = 'diverted') AS diverted,
           count(arrival_delay) AS measured, count(*) FILTER (arrival_delay < 15) AS on_time,
           on_time / nullif(measured, 0) AS on_time_rate,
           avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
    FROM latest_legs
    GROUP BY airline_iata
)
