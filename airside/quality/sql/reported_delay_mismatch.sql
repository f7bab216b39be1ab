-- uses: latest_legs
SELECT airline_iata, flight_end, count(*) AS compared, count(*) FILTER (gap > 1) AS mismatches,
       avg(gap) AS mean_abs_difference, max(gap) AS max_abs_difference
FROM (
    SELECT airline_iata, unnest(['departure', 'arrival']) AS flight_end,
           abs(unnest([departure_delay - dep_delay, arrival_delay - arr_delay])) AS gap
    FROM latest_legs
)
WHERE gap IS NOT NULL
GROUP BY ALL
