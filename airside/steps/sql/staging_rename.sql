-- uses: table_scan AS current_rows, stg_flights
SELECT * FROM stg_flights
