-- uses: leg_reports
SELECT flight_iata, dep_scheduled, dep_iata, board_time,
       row_number() OVER (PARTITION BY dep_iata, board_time ORDER BY dep_scheduled, flight_iata)
           ::INT AS board_position,
       arr_iata, dep_gate, dep_estimated, flight_status, data_retrieved_at AS known_at
FROM (
    SELECT *, date_trunc('hour', dep_scheduled) AS board_time
    FROM leg_reports
    WHERE data_retrieved_at <= board_time
    QUALIFY nth = max(nth) OVER (PARTITION BY flight_iata, dep_scheduled)
)
WHERE dep_iata IS NOT NULL
