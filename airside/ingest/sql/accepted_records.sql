-- The keyed records of batches without a fault.
-- uses: repeated_operations
SELECT *
FROM keyed_records
WHERE flight_id IS NOT NULL
  AND batch_id NOT IN (SELECT batch_id FROM repeated_operations)
  AND batch_id NOT IN (
      SELECT batch_id FROM keyed_records WHERE flight_id IS NOT NULL AND unconvertible > 0)
