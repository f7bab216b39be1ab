SELECT flight_iata, report_id, data_retrieved_at, airline_iata, dep_iata, arr_iata, dep_scheduled,
       flight_status, date_diff('microsecond', dep_scheduled, dep_actual) / 6e7 AS departure_delay,
       date_diff('microsecond', arr_scheduled, arr_actual) / 6e7 AS arrival_delay
FROM flight_reports
WHERE flight_iata IS NOT NULL AND coalesce(dep_iata, dep_icao) IS NOT NULL
  AND coalesce(arr_iata, arr_icao) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_iata
    ORDER BY data_retrieved_at DESC, dep_scheduled DESC, arr_scheduled DESC, report_id DESC)
