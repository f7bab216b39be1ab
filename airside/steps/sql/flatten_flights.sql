-- uses: safe_nested_get AS incoming_text, typed_records
SELECT * FROM typed_records
