-- uses: latest_legs
WITH flown AS (
    SELECT *, row_number() OVER (
                  PARTITION BY aircraft_registration ORDER BY dep_scheduled, flight_iata) AS turn
    FROM latest_legs
    WHERE codeshare_flight_iata IS NULL AND flight_status IS DISTINCT FROM 'cancelled'
)
SELECT o.flight_iata, o.dep_scheduled, o.aircraft_registration, o.dep_iata,
       i.flight_iata AS inbound_flight_iata,
       date_diff('microsecond', i.arr_scheduled, o.dep_scheduled) / 6e7 AS planned_ground_minutes,
       date_diff('microsecond', i.arr_actual, o.dep_actual) / 6e7 AS actual_ground_minutes,
       i.arrival_delay AS inbound_delay, o.departure_delay AS outbound_delay
FROM flown o
JOIN flown i ON i.aircraft_registration = o.aircraft_registration AND i.turn = o.turn - 1
WHERE i.arr_iata = o.dep_iata AND planned_ground_minutes BETWEEN 0 AND 24 * 60
