-- Each flight's records from the last accepted batch that holds it.
-- uses: accepted_records
SELECT * EXCLUDE (key_source, unconvertible),
       NULL::VARCHAR AS api_call_id, NULL::VARCHAR AS aircraft_icao
FROM accepted_records
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY flight_id)
