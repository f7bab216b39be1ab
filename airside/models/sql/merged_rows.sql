-- The bronze rows behind the fact table after new flights were merged into it.
-- uses: current_rows AS old_rows, current_loaded_rows
SELECT *, if(flight_id IN (SELECT flight_id FROM old_rows), 'updated', 'inserted') AS merge_action
FROM current_loaded_rows
WHERE batch_id IS NOT NULL
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action
FROM old_rows
WHERE flight_id NOT IN (SELECT flight_id FROM current_loaded_rows WHERE batch_id IS NOT NULL)
