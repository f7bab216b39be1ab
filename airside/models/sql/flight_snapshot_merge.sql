-- uses: record_text AS incoming_text, current_rows, current_loaded_rows
WITH versions AS (
    SELECT *, 1 AS version FROM current_rows
    UNION ALL BY NAME
    SELECT *, 1 AS version FROM current_loaded_rows ANTI JOIN current_rows USING (flight_id)
    UNION ALL BY NAME
    SELECT b.*, 2 AS version
    FROM current_loaded_rows b
    JOIN current_rows a USING (flight_id)
    WHERE b.data_retrieved_at > coalesce(a.data_retrieved_at, '-infinity')
      AND (a.flight_status IS DISTINCT FROM b.flight_status
           OR a.dep_scheduled IS DISTINCT FROM b.dep_scheduled
           OR a.dep_gate IS DISTINCT FROM b.dep_gate
           OR a.aircraft_registration IS DISTINCT FROM b.aircraft_registration)
)
SELECT flight_id, version, flight_status, dep_scheduled AS departure_scheduled_time, dep_gate,
       aircraft_registration, data_retrieved_at AS valid_from,
       lead(data_retrieved_at) OVER (PARTITION BY flight_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
