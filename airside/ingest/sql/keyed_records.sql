-- Typed records with the flight id that their batch gives them.
-- uses: typed_records
SELECT *,
       if(count(flight_iata) OVER (PARTITION BY batch_id) = 0, 'icao', 'iata') AS key_source,
       if(key_source = 'icao', flight_icao, flight_iata) AS flight_id
FROM typed_records
