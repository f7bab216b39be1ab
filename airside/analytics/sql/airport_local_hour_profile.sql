-- uses: latest_legs
SELECT dep_iata, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
       count(*) AS departures, avg(departure_delay) AS avg_departure_delay
FROM (
    SELECT *, timezone(zones.name, timezone('UTC', dep_scheduled)) AS local_time
    FROM latest_legs
    LEFT JOIN (
        SELECT name FROM pg_timezone_names()
        WHERE name = 'UTC' OR (name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
    ) zones ON zones.name = dep_timezone
)
WHERE dep_iata IS NOT NULL
GROUP BY ALL
