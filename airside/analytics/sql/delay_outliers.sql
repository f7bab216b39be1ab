-- uses: latest_legs
WITH delays AS (
    SELECT *, date_diff('microsecond', arr_scheduled, arr_actual) AS delay
    FROM latest_legs WHERE arrival_delay IS NOT NULL
), routes AS (
    SELECT dep_iata, arr_iata, count(*) AS route_legs,
           list(delay ORDER BY delay)[ceil(count(*) / 4)::INT] AS low,
           list(delay ORDER BY delay)[ceil(3 * count(*) / 4)::INT] AS high
    FROM delays GROUP BY dep_iata, arr_iata
)
SELECT flight_iata, dep_scheduled, dep_iata, arr_iata, arrival_delay, route_legs,
       low / 6e7 AS q1, high / 6e7 AS q3
FROM delays
JOIN routes USING (dep_iata, arr_iata)
WHERE route_legs >= 10 AND delay NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
