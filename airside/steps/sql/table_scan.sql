SELECT * EXCLUDE (raw_json) FROM bronze_flights
