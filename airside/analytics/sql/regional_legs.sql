-- Each leg once for every region that lists its departure airport.
-- uses: latest_legs
SELECT *
FROM latest_legs
JOIN (SELECT DISTINCT airport_iata AS dep_iata, region_name FROM region_airports) USING (dep_iata)
