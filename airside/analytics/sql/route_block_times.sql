-- uses: latest_legs
SELECT dep_iata, arr_iata, count(*) AS legs, avg(planned) AS avg_scheduled_minutes,
       quantile_cont(flown, 0.5) AS median_actual_minutes,
       quantile_cont(flown, 0.9) AS p90_actual_minutes,
       count(*) FILTER (flown > planned) AS overruns
FROM (
    SELECT *, date_diff('microsecond', dep_scheduled, arr_scheduled) / 6e7 AS planned,
           date_diff('microsecond', dep_actual, arr_actual) / 6e7 AS flown
    FROM latest_legs
)
WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND planned > 0 AND flown > 0
GROUP BY ALL
