-- Typed records under their own best code, with bad values forgiven.
-- uses: typed_records
SELECT * REPLACE (0 AS unconvertible), 'own' AS key_source,
       coalesce(flight_iata, flight_icao) AS flight_id
FROM typed_records
