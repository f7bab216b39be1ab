-- uses: fct_flights
SELECT flight_status, flight_status_description, count(*) AS flights FROM fct_flights GROUP BY ALL
