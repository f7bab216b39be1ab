-- uses: leg_reports
SELECT airline_iata,
       date_diff('microsecond', data_retrieved_at, landing) // 3600000000 AS lead_hours,
       count(*) AS estimates, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       count(*) FILTER (abs(miss) <= 15) AS within_15
FROM (
    SELECT *, arg_max(arr_actual, nth) OVER (PARTITION BY flight_iata, dep_scheduled) AS landing,
           date_diff('microsecond', landing, arr_estimated) / 6e7 AS miss
    FROM leg_reports
)
WHERE arr_estimated IS NOT NULL AND data_retrieved_at < landing
GROUP BY ALL
