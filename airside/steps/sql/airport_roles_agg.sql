-- uses: dim_airports
SELECT airport_iata, airport_name, airport_roles FROM dim_airports
