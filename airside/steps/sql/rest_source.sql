SELECT DISTINCT poll_id, retrieved_at, http_status, if(http_status IS NULL, NULL, body) AS body
FROM api_responses
