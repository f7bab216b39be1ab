-- uses: latest_legs
WITH flagged AS (
    SELECT *, (departure_delay >= 15 AND lag(arrival_delay) OVER rotation >= 15
               AND dep_iata = lag(arr_iata) OVER rotation
               AND dep_scheduled <= lag(arr_scheduled) OVER rotation + INTERVAL 6 HOUR)
              IS NOT TRUE AS is_root
    FROM latest_legs
    WHERE codeshare_flight_iata IS NULL AND aircraft_registration IS NOT NULL
      AND dep_actual IS NOT NULL
    WINDOW rotation AS (PARTITION BY aircraft_registration ORDER BY dep_scheduled, flight_iata)
), numbered AS (
    SELECT *, sum(is_root::INT) OVER (
                  PARTITION BY aircraft_registration ORDER BY dep_scheduled, flight_iata) AS run
    FROM flagged
)
SELECT flight_iata, dep_scheduled, aircraft_registration,
       first(flight_iata) OVER along AS root_flight_iata,
       first(dep_scheduled) OVER along AS root_dep_scheduled,
       (row_number() OVER along - 1)::INT AS depth,
       sum(departure_delay) OVER along AS cumulative_delay
FROM numbered
WINDOW along AS (PARTITION BY aircraft_registration, run ORDER BY dep_scheduled, flight_iata)
QUALIFY count(*) OVER (PARTITION BY aircraft_registration, run) > 1
