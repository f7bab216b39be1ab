SELECT region_name, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS reports,
       count(*) FILTER (dep_delay >= 15) AS delayed_reports, avg(dep_delay) AS avg_dep_delay,
       max(dep_delay) AS max_dep_delay
FROM (
    SELECT *, date_trunc('hour', coalesce(flight_updated, data_retrieved_at))
              - to_hours(unnest([0, 1, 2])) AS window_start
    FROM (SELECT DISTINCT * FROM flight_reports)
)
JOIN (SELECT DISTINCT airport_iata AS dep_iata, region_name FROM region_airports) USING (dep_iata)
GROUP BY ALL
