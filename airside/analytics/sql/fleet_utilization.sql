-- Cuts each day at every take-off and landing, and adds up the stretches that some leg covers.
-- uses: latest_legs
WITH pieces AS (
    SELECT aircraft_registration, flight_date, greatest(dep_actual, flight_date) AS begins,
           least(arr_actual, flight_date + 1) AS ends
    FROM (SELECT *, dep_actual::DATE + unnest([0, 1]) AS flight_date FROM latest_legs)
    WHERE aircraft_registration IS NOT NULL AND arr_actual <= dep_actual + INTERVAL 24 HOUR
      AND begins < ends
), stretches AS (
    SELECT *, sum(step) OVER along AS covering,
           date_diff('microsecond', cut, lead(cut) OVER along) / 3.6e9 AS hours
    FROM (SELECT *, unnest([begins, ends]) AS cut, unnest([1, -1]) AS step FROM pieces)
    WINDOW along AS (PARTITION BY aircraft_registration, flight_date ORDER BY cut)
)
SELECT aircraft_registration, flight_date, count(*) FILTER (step = 1) AS legs,
       sum(hours) FILTER (covering > 0) AS flown_hours
FROM stretches
GROUP BY ALL
