-- uses: stg_flights
SELECT * FROM stg_flights
