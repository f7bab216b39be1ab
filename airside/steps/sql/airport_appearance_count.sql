-- uses: dim_airports
SELECT airport_iata, airport_name, appearance_count FROM dim_airports
