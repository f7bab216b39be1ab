-- The bronze rows behind the fact table after the waiting records were merged into it.
-- uses: record_text AS incoming_text, merged_rows
SELECT * FROM merged_rows
