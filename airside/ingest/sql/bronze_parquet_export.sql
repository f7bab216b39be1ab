SELECT * FROM bronze_flights
