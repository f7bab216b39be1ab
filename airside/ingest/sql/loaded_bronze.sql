-- The stored bronze table after the incoming batches.
-- uses: inserted_rows
SELECT * FROM bronze_flights ANTI JOIN inserted_rows USING (flight_id)
UNION ALL BY NAME
SELECT * FROM inserted_rows
