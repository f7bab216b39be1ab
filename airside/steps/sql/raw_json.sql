-- uses: record_json
SELECT * FROM record_json
