WITH aged AS (
    SELECT *, date_diff('microsecond', data_retrieved_at, max(data_retrieved_at) OVER ()) / 3.6e9
              AS hours
    FROM bronze_flights
)
SELECT airline_iata, count(DISTINCT flight_id) AS flights,
       flights - count(DISTINCT flight_id) FILTER (hours <= 24) AS stale_flights,
       max(data_retrieved_at) AS last_retrieved_at, min(hours) AS hours_behind
FROM aged
GROUP BY airline_iata
