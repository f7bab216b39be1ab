-- uses: latest_legs
WITH RECURSIVE routes AS (
    SELECT airline_iata, dep_iata, arr_iata, count(*) AS legs FROM latest_legs
    WHERE airline_iata IS NOT NULL AND dep_iata <> arr_iata GROUP BY ALL
), hubs AS (
    SELECT airline_iata, dep_iata AS hub_iata, count(*) OVER (PARTITION BY airline_iata) AS longest
    FROM routes GROUP BY airline_iata, dep_iata
    QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY sum(legs) DESC, dep_iata) = 1
), walks(airline_iata, airport_iata, steps, longest) AS (
    SELECT airline_iata, hub_iata, 0, longest FROM hubs
    UNION
    SELECT w.airline_iata, arr_iata, steps + 1, longest
    FROM walks w
    JOIN routes r ON r.airline_iata = w.airline_iata AND dep_iata = airport_iata
    WHERE steps < longest
)
SELECT airline_iata, airport_iata, hub_iata, min(steps) AS min_legs
FROM (SELECT DISTINCT airline_iata, unnest([dep_iata, arr_iata]) AS airport_iata FROM routes)
JOIN hubs USING (airline_iata)
LEFT JOIN walks USING (airline_iata, airport_iata)
GROUP BY ALL
