-- uses: latest_legs
SELECT airport_iata, flight_date, coalesce(departures, 0) AS departures,
       coalesce(arrivals, 0) AS arrivals, coalesce(cancelled, 0) AS cancelled_departures,
       avg_departure_delay, avg_arrival_delay
FROM (
    SELECT dep_iata AS airport_iata, dep_scheduled::DATE AS flight_date, count(*) AS departures,
           count(*) FILTER (flight_status = 'cancelled') AS cancelled,
           avg(departure_delay) AS avg_departure_delay
    FROM latest_legs GROUP BY ALL
)
FULL JOIN (
    SELECT arr_iata AS airport_iata, arr_scheduled::DATE AS flight_date, count(*) AS arrivals,
           avg(arrival_delay) AS avg_arrival_delay
    FROM latest_legs GROUP BY ALL
) USING (airport_iata, flight_date)
WHERE airport_iata IS NOT NULL AND flight_date IS NOT NULL
