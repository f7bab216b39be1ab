-- uses: ingest_saved_responses
SELECT * FROM ingest_saved_responses
