-- uses: pending_polls, response_text
SELECT * FROM response_text WHERE batch_id IN (SELECT poll_id FROM pending_polls)
