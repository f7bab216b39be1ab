-- uses: current_rows
SELECT flight_id,
       CASE WHEN leaves AND arrives THEN 'domestic' WHEN leaves THEN 'outbound' ELSE 'inbound' END
           AS direction,
       airline_iata, dep_iata, arr_iata, dep_scheduled, flight_status,
       date_diff('microsecond', dep_scheduled, dep_actual) / 6e7 AS departure_delay,
       date_diff('microsecond', arr_scheduled, arr_actual) / 6e7 AS arrival_delay
FROM (
    SELECT *, ['LIS', 'OPO', 'FNC', 'PDL', 'VRL'] AS home,
           list_contains(home, dep_iata) AS leaves, list_contains(home, arr_iata) AS arrives
    FROM current_rows
)
WHERE leaves OR arrives
