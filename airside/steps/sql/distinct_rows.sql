-- uses: identified_airline_filter
SELECT DISTINCT * EXCLUDE (flight_id) FROM identified_airline_filter
