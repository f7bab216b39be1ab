-- Each distinct decoded record as JSON.
SELECT DISTINCT record_seq,
       to_json(struct_pack(flight, aircraft, airline, codeshare, departure, arrival,
                           flight_status, updated)) AS raw_json
FROM flight_records
